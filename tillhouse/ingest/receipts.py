"""Detect batches that were ingested before all their files had arrived.

Before a table ingests a batch, the batch's row count is recorded in a receipt file. If the feed
later has more rows for that batch, all versions from that batch onward are rolled back and
reprocessed, giving the same result as if the batch had arrived complete.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from tillhouse.entities import Entity
from tillhouse.sources import files
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)


def get_received_row_counts(table: Table) -> dict[int, int]:
    """Return the number of feed rows a table received per batch, including duplicates."""
    file_names = files.list_names(table.spark, f"{table.path}/_receipts")
    receipts = (name.split(".")[:2] for name in file_names if name.endswith(".rows"))
    return dict(
        sorted((int(batch_no), int(row_count)) for batch_no, row_count in receipts)
    )


def record_receipts(
    table: Table, feeds: Feeds, entity: Entity, max_batch_no: int
) -> None:
    """Record the row count of each batch that a table is about to ingest."""
    last_batch = table.latest()
    received_counts = get_received_row_counts(table)
    for batch_no, (row_count, _) in feeds.deliveries(entity).items():
        is_pending = (
            last_batch is None or last_batch < batch_no
        ) and batch_no <= max_batch_no
        if is_pending and row_count > received_counts.get(batch_no, 0):
            _write_receipt(table, batch_no, row_count)


def copy_receipts(source_table: Table, target_table: Table) -> None:
    """Copy receipts to a new copy of a table so that it can resume ingestion at the same point."""
    for batch_no, row_count in get_received_row_counts(source_table).items():
        _write_receipt(target_table, batch_no, row_count)


def roll_back_grown_deliveries(
    feeds: Feeds,
    ingest_tables: Mapping[Entity, Table],
    derived_tables: Iterable[Table] = (),
) -> None:
    """Roll back all versions, starting at the earliest batch that gained rows after ingestion.

    ``derived_tables`` are rolled back before ``ingest_tables``, so an interrupted call is safe to
    retry.
    """
    stale_batches = {
        table: _find_grown_deliveries(table, feeds, entity)
        for entity, table in ingest_tables.items()
    }
    if any(stale_batches.values()):
        resume_batch = min(
            batch_no for batches in stale_batches.values() for batch_no in batches
        )
        log.warning(
            "batch %s has grown since it was loaded, so loading resumes there",
            resume_batch,
        )
        for table in (
            *derived_tables,
            *sorted(stale_batches, key=lambda t: resume_batch in stale_batches[t]),
        ):
            table.withdraw(resume_batch)


def _write_receipt(table: Table, batch_no: int, row_count: int) -> None:
    files.write_text_atomic(
        table.spark, f"{table.path}/_receipts/{batch_no}.{row_count}.rows", ""
    )


def _find_grown_deliveries(table: Table, feeds: Feeds, entity: Entity) -> list[int]:
    last_batch = table.latest()
    received_counts = get_received_row_counts(table)
    if last_batch is None:
        return []
    batches = feeds.deliveries(entity).items()
    return [
        n
        for n, (row_count, _) in batches
        if n <= last_batch and row_count > received_counts.get(n, 0)
    ]
