"""Warehouse maintenance tests: late files, landing refreshes, retractions, compaction and schema evolution."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.made_up import FeedBuilder, write_inputs
from tests.support import bag, diff_against_sql
from tillhouse.cli import main
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, SALES_ENTITIES
from tillhouse.ingest import sql as ingest_sql
from tillhouse.ingest.bronze import bronze_orders, read_live_rows
from tillhouse.ingest.receipts import get_received_row_counts
from tillhouse.maintenance.repairs import schema_evolving_upsert
from tillhouse.plans import sql as plans_sql
from tillhouse.plans.totals import customer_sales_incremental
from tillhouse.plans.warehouse import Warehouse


def write_landing_files(
    source, landing_dir, predicate, entities=ENTITIES, suffix=".parquet", **extra_cols
):
    """Write a new file per feed with the rows matching ``predicate``, plus constant ``extra_cols``."""
    for entity in entities:
        table = pq.read_table(f"{source}/{entity.feed_name}.parquet").filter(predicate)
        for name, value in extra_cols.items():
            table = table.append_column(
                name, pc.add(pc.multiply(table["change_seq"], 0), value)
            )
        feed_dir = Path(landing_dir, entity.feed_name + suffix)
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
        )
    return str(landing_dir)


@pytest.fixture(scope="module")
def three_deliveries(tmp_path_factory):
    """Write three batches. Batch 2 has future-dated order 2 along with order 3; batch 3 has order 4."""
    builder = FeedBuilder()
    builder.members(1, 1, "01-10")
    for sale in [(1, 1, "02-01"), (2, 2, "12-01"), (2, 3, "02-03"), (3, 4, "02-04")]:
        builder.sale(*sale)
    return builder.write(tmp_path_factory.mktemp("feeds"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (bronze_orders, ingest_sql.BRONZE_ORDERS),
        (customer_sales_incremental, plans_sql.CUSTOMER_SALES_INCREMENTAL),
    ],
    ids=["bronze", "totals"],
)
def test_partially_landed_batch_loses_no_rows(spark, hostile, tmp_path, job, statement):
    batch_no = pc.field("batch_no")
    arrives_early = (batch_no == 1) | ((batch_no == 2) & (pc.field("change_seq") < 180))
    for predicate in (arrives_early, ~arrives_early):
        df = job(
            spark,
            write_landing_files(hostile, tmp_path / "feeds", predicate, SALES_ENTITIES),
            f"{tmp_path}/target",
        )
    assert not diff_against_sql(df, hostile, statement)


def test_landed_files_load_to_gold_exactly_once_after_quality_checks_pass(
    spark, tmp_path
):
    builder = FeedBuilder()
    builder.members(1, 1, "01-10")
    builder.sale(1, 1, "02-01")
    source = builder.write(tmp_path / "feeds")
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, f"{tmp_path}/dw")
    argv = [
        "refresh-landed",
        str(landing_dir),
        warehouse.root,
        f"{tmp_path}/progress",
        "--retries=0",
    ]
    assert main(argv) == 0
    assert not Path(warehouse.root).exists()

    is_first_batch = pc.field("batch_no") == 1
    write_landing_files(
        source,
        landing_dir,
        is_first_batch,
        [e for e in ENTITIES if e != CUSTOMERS],
        suffix="",
    )
    assert main(argv) == 1
    assert warehouse.fact.latest() is None
    write_landing_files(
        source, landing_dir, is_first_batch, [CUSTOMERS, ORDERS], suffix=""
    )
    assert main(argv) == 0
    assert warehouse.fact.read().first().customer_sk != "UNKNOWN"
    assert read_live_rows(warehouse.bronze(ORDERS)).count() == 1
    assert get_received_row_counts(warehouse.bronze(ORDERS)) == {1: 1, 2: 1}

    paths_before_rerun = sorted(Path(warehouse.root).rglob("*"))
    assert main(argv) == 0
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before_rerun


def test_schema_evolving_upsert_merges_new_extracts_idempotently(spark, tmp_path):
    builder = FeedBuilder()
    builder.change(CUSTOMERS, 1, 1, "01-10", phone="1")
    for customer_id, points in [(1, 5), (2, 6), (2, 6)]:
        extract = {
            "customer_extract": [{"customer_id": customer_id, "loyalty_points": points}]
        }
        source = write_inputs(tmp_path / "feeds", builder.tables | extract)
        customers = schema_evolving_upsert(spark, source, f"{tmp_path}/customers")
    actual = bag(customers, "customer_id", "phone", "loyalty_points")
    assert actual == bag([(1, "1", 5), (2, None, 6)])
