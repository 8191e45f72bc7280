"""Load, refresh and query a retail warehouse.

Exit codes: 1 for a data quality failure, 2 for a usage error and 3 if the job could not finish.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import REPORTS, SCORERS, STREAM_JOBS, Query, find_queries
from tillhouse.entities import ENTITIES
from tillhouse.ingest.capture import capture_delivery, read_snapshots
from tillhouse.ingest.database import extract_table, load_tables
from tillhouse.ingest.dumps import dump_tables
from tillhouse.ingest.initial_load import audit_load, load_export
from tillhouse.learning.fits import load_latest_model
from tillhouse.maintenance.compaction import compact_warehouse
from tillhouse.maintenance.erasure import deleted_customers, erase_customers
from tillhouse.maintenance.files import write_partitioned_by_month
from tillhouse.maintenance.repairs import repair_fact
from tillhouse.maintenance.rollback import withdraw_delivery
from tillhouse.operators.layout import compact, describe_layout
from tillhouse.plans.backfill import backfill, backfill_orders
from tillhouse.plans.refresh import (
    Outcome,
    pending_runs,
    refresh,
    refresh_in_turn,
    run_for,
    with_retries,
)
from tillhouse.plans.state import StoredState, get_last_complete_state
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.jdbc import Database
from tillhouse.sources.tables import Table
from tillhouse.streaming.landed import refresh_landed
from tillhouse.streaming.logs import key_order_changes
from tillhouse.streaming.triggered import StreamFolders

log = logging.getLogger(__name__)

# Commands that validate data return whether validation failed; the others return None.
Command = Callable[[argparse.Namespace], bool | None]
AddCommand = Callable[..., argparse.ArgumentParser]

_FOLDER_HELP = {
    "export": "folder of CSV files",
    "raw": "folder of the six typed tables",
    "bronze": "folder for the extracted tables",
    "source": "folder of change feeds",
    "successor": "new folder for the warehouse",
    "warehouse": "root folder of the warehouse",
    "table": "folder of a table",
    "target": "folder for the job's tables",
    "landing": "folder with one subfolder of Parquet files per feed",
    "checkpoint": "folder for the job's progress",
    "model": "folder of a model's fits, of which the newest is used",
}
# Query option parsers, keyed by the type of the default value. Other types are parsed as str.
_OPTION_TYPES = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return 1 if args.run(args) else 0
    except (FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
    except Exception:
        log.exception("the job could not finish")
    return 3


def _load_csv(args: argparse.Namespace) -> bool:
    """Load a CSV export into typed raw tables."""
    loads = load_export(_get_spark(), args.export, args.raw, multiline=args.multiline)
    audit_load(_get_spark(), loads).show(truncate=False)
    for load in loads:
        for reason, record_count in load.faults.items():
            print(f"{load.entity.name}: {record_count} bad records ({reason})")
    return any(load.status != "loaded" for load in loads)


def _dump_csv(args: argparse.Namespace) -> None:
    """Export the current state of the six source tables from the feeds to CSV."""
    feeds = Feeds(_get_spark(), args.source)
    tables = {entity: feeds.current(entity) for entity in ENTITIES}
    for entity, row_count in dump_tables(_get_spark(), tables, args.export).items():
        print(f"{entity.name}: {row_count} rows")


def _load_database(args: argparse.Namespace) -> None:
    """Load the raw tables into a relational database."""
    load_tables(args.raw, _build_database(args))


def _extract(args: argparse.Namespace) -> None:
    """Extract the six source tables from a relational database."""
    for entity in ENTITIES:
        extract_table(_build_database(args), entity, args.bronze)


def _capture(args: argparse.Namespace) -> None:
    """Diff a full snapshot of the six tables against the feeds and write the changes as a batch."""
    batch_no = capture_delivery(
        _get_spark(), read_snapshots(_get_spark(), args.raw), args.source
    )
    print(f"any differences are in batch {batch_no}")


def _refresh(args: argparse.Namespace) -> bool:
    """Refresh a warehouse from the feeds, one run per batch."""
    if args.rebuild and args.batch is None:
        args.usage_error("--rebuild needs --batch")
    feeds = Feeds(_get_spark(), args.source)
    warehouse = Warehouse(_get_spark(), args.warehouse)
    if args.batch is None:
        planned_runs = pending_runs(feeds, warehouse)
    else:
        planned_runs = [
            replace(run_for(feeds, warehouse, args.batch), rebuild=args.rebuild)
        ]
    feed_entities = [entity for entity in ENTITIES if entity.name in args.change_feed]
    runs = [
        replace(run, merge_fact=args.merge_fact, change_feeds=feed_entities)
        for run in planned_runs
    ]
    retry_delay = timedelta(seconds=args.retry_pause)
    return _report_outcomes(
        with_retries(
            lambda: refresh_in_turn(runs, args.gates), args.retries, retry_delay
        )
    )


def _refresh_landed(args: argparse.Namespace) -> bool:
    """Process change files that have landed since the last run through to the gold layer."""
    folders = StreamFolders(args.landing, args.warehouse, args.checkpoint)
    run_refresh = partial(refresh_landed, _get_spark(), folders, args.gates)
    outcomes = with_retries(
        run_refresh, args.retries, timedelta(seconds=args.retry_pause)
    )
    # Only the last outcome matters: a successful run also covers runs that failed a quality gate.
    return _report_outcomes(outcomes[-1:])


def _withdraw(args: argparse.Namespace) -> bool:
    """Permanently roll back a bad batch from a warehouse and replay the later runs."""
    feeds = Feeds(_get_spark(), args.source)
    warehouse = Warehouse(_get_spark(), args.warehouse)
    return _report_outcomes(withdraw_delivery(feeds, warehouse, args.batch, args.gates))


def _erase_customers(args: argparse.Namespace) -> None:
    """Write a copy of a warehouse with selected customers' PII erased from every version."""
    warehouse = Warehouse(_get_spark(), args.warehouse)
    ids_df = (
        _get_spark().read.parquet(args.ids)
        if args.ids
        else deleted_customers(warehouse)
    )
    new_warehouse = erase_customers(warehouse, ids_df, args.successor)
    print(
        f"use {new_warehouse.root} from now on, and remove {warehouse.root} to finish the erasure"
    )


def _backfill(args: argparse.Namespace) -> bool:
    """Backfill a new warehouse with the history of all batches in one pass."""
    return _report_outcomes(
        [
            refresh(
                backfill(Warehouse(_get_spark(), args.warehouse), args.source),
                args.gates,
            )
        ]
    )


def _catch_up(args: argparse.Namespace) -> None:
    """Backfill the order history that daily runs over a date range would have produced."""
    feeds = Feeds(_get_spark(), args.source)
    target = Table(_get_spark(), args.table)
    backfill_orders(feeds, target, args.first_day, args.last_day)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the available change files, then stop."""
    STREAM_JOBS[args.name](
        _get_spark(), StreamFolders(args.landing, args.target, args.checkpoint)
    )


def _stream_keys(args: argparse.Namespace) -> None:
    """Enrich the available order changes with surrogate keys from a warehouse, then stop."""
    folders = StreamFolders(args.landing, args.target, args.checkpoint)
    key_order_changes(
        _get_spark(),
        folders,
        get_last_complete_state(Warehouse(_get_spark(), args.warehouse)),
    )


def _report(args: argparse.Namespace) -> None:
    """Run a report on a stored warehouse."""
    warehouse = Warehouse(_get_spark(), args.warehouse)
    if args.batch is None:
        state = get_last_complete_state(warehouse)
    else:
        state = StoredState(warehouse, args.batch)
    _write_or_show(REPORTS[args.name](state), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables of a warehouse."""
    Warehouse(_get_spark(), args.warehouse).register_views(args.batch)
    _write_or_show(_get_spark().sql(args.statement), args)


def _repair_keys(args: argparse.Namespace) -> None:
    """Copy the fact table, mapping early-arriving facts to their first dimension version."""
    warehouse = Warehouse(_get_spark(), args.warehouse)
    _write_or_show(repair_fact(get_last_complete_state(warehouse), warehouse), args)


def _score(args: argparse.Namespace) -> None:
    """Apply a saved model to the feeds."""
    feeds = Feeds(_get_spark(), args.source)
    _write_or_show(
        SCORERS[args.name](feeds, load_latest_model(_get_spark(), args.model)), args
    )


def _list_expired_files(args: argparse.Namespace) -> None:
    """List the files referenced only by expired table versions. Nothing is deleted."""
    for path in Table(_get_spark(), args.table).expired(args.keep_from):
        print(path)


def _read(args: argparse.Namespace) -> None:
    """Read a stored table at its latest version or as of an earlier batch."""
    _write_or_show(Table(_get_spark(), args.table).read(args.batch), args)


def _compact(args: argparse.Namespace) -> None:
    """Write a compacted, partitioned and sorted copy of a stored table or Parquet directory."""
    table = Table(_get_spark(), args.table)
    source_df = (
        table.read() if table.versions() else _get_spark().read.parquet(args.table)
    )
    compacted_df = compact(source_df, args.target, args.partition, args.sort_by)
    describe_layout(compacted_df, args.partition).show(truncate=False)


def _compact_warehouse(args: argparse.Namespace) -> None:
    """Compact the small files of a warehouse's tables in place."""
    _write_or_show(
        compact_warehouse(Warehouse(_get_spark(), args.warehouse), args.tables), args
    )


def _partition_sales(args: argparse.Namespace) -> None:
    """Write a copy of the wide table partitioned by order month, for time-range queries."""
    wide_df = get_last_complete_state(Warehouse(_get_spark(), args.warehouse)).wide()
    describe_layout(
        write_partitioned_by_month(wide_df, args.target), "order_month"
    ).show(truncate=False)


def _query(args: argparse.Namespace) -> None:
    """Run a query over the feeds."""
    query = find_queries()[args.name]
    options = {name: getattr(args, name) for name in _get_query_defaults(query)}
    _write_or_show(query(_get_spark(), args.source, **options), args)


def _list_queries(args: argparse.Namespace) -> None:
    """List all queries, each with a one-line description."""
    for name, query in find_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("tillhouse")


def _build_database(args: argparse.Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(_get_spark(), args.url, properties, args.connections)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _report_outcomes(outcomes: Sequence[Outcome]) -> bool:
    for outcome in outcomes:
        failed_stage = outcome.failed_stage
        print(
            f"batch {outcome.batch_no}: {f'checks failed in {failed_stage}' if failed_stage else 'success'}"
        )
    return any(outcome.failed_stage for outcome in outcomes)


def _get_query_defaults(query: Query) -> dict[str, object]:
    """Return the defaults of a query's optional parameters, which are exposed as CLI options."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, handler: Command, *folders: str, choices: Iterable[str] = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, usage_error=command.error)
        if choices:
            command.add_argument("name", choices=choices)
        for folder in folders:
            command.add_argument(folder, help=_FOLDER_HELP[folder])
        return command

    for add_commands in (
        _add_load_commands,
        _add_refresh_commands,
        _add_read_commands,
        _add_query_commands,
        _add_maintenance_commands,
    ):
        add_commands(add)
    return parser


def _add_load_commands(add: AddCommand) -> None:
    load_csv_parser = add("load-csv", _load_csv, "export", "raw")
    load_csv_parser.add_argument(
        "--multiline", action="store_true", help="accept quoted line breaks"
    )
    add("dump-csv", _dump_csv, "source", "export")
    load_db_parser = add("load-database", _load_database, "raw")
    for command in (load_db_parser, add("extract", _extract, "bronze")):
        command.add_argument("url", help="JDBC address of the database")
        command.add_argument(
            "--properties", type=Path, help="JSON file with user and password"
        )
        command.add_argument(
            "--connections", type=int, default=8, help="sessions open at once"
        )
    add("capture", _capture, "raw", "source")
    add("stream", _stream, "landing", "target", "checkpoint", choices=STREAM_JOBS)
    add("stream-keys", _stream_keys, "warehouse", "landing", "target", "checkpoint")


def _add_refresh_commands(add: AddCommand) -> None:
    refresh_parser = add("refresh", _refresh, "source", "warehouse")
    refresh_parser.add_argument("--batch", type=int, help="run for this delivery only")
    refresh_parser.add_argument(
        "--rebuild", action="store_true", help="reload silver, keep dimensions"
    )
    refresh_parser.add_argument(
        "--merge-fact", action="store_true", help="merge changed fact rows"
    )
    refresh_parser.add_argument(
        "--change-feed",
        action="append",
        default=[],
        choices=[entity.name for entity in ENTITIES],
        help="publish this silver table's row-level changes; can be repeated",
    )
    landed_parser = add(
        "refresh-landed", _refresh_landed, "landing", "warehouse", "checkpoint"
    )
    for command in (refresh_parser, landed_parser):
        command.add_argument(
            "--retries", type=int, default=2, help="restarts after an error"
        )
        command.add_argument(
            "--retry-pause", type=float, default=300, help="in seconds"
        )
    withdraw_parser = add("withdraw", _withdraw, "source", "warehouse")
    withdraw_parser.add_argument("batch", type=int, help="the delivery to withdraw")
    backfill_parser = add("backfill", _backfill, "source", "warehouse")
    for command in (refresh_parser, landed_parser, withdraw_parser, backfill_parser):
        help_text = "log failed checks and go on"
        command.add_argument(
            "--no-gates", dest="gates", action="store_false", help=help_text
        )

    catch_up_parser = add("catch-up", _catch_up, "source", "table")
    catch_up_parser.add_argument("first_day", type=date.fromisoformat)
    catch_up_parser.add_argument("last_day", type=date.fromisoformat)


def _add_read_commands(add: AddCommand) -> None:
    report_parser = add("report", _report, "warehouse", choices=REPORTS)
    sql_parser = add("sql", _sql, "warehouse")
    sql_parser.add_argument(
        "statement", help="such as: SELECT count(*) FROM fact_orders"
    )
    for command in (report_parser, sql_parser, add("read", _read, "table")):
        command.add_argument(
            "--batch", type=int, help="as of the run for this delivery"
        )
        _add_output_option(command)
    _add_output_option(add("score", _score, "source", "model", choices=SCORERS))


def _add_query_commands(add: AddCommand) -> None:
    add("list", _list_queries)
    subparsers = add("query", _query).add_subparsers(
        dest="name", metavar="name", required=True
    )
    for name, query in find_queries().items():
        command = subparsers.add_parser(name, description=inspect.getdoc(query))
        command.add_argument("source", help=_FOLDER_HELP["source"])
        for option, default in _get_query_defaults(query).items():
            is_multi_value = isinstance(default, tuple)
            command.add_argument(
                f"--{option.replace('_', '-')}",
                type=_OPTION_TYPES.get(
                    type(default[0] if is_multi_value else default), str
                ),
                nargs="+" if is_multi_value else None,
                default=default,
                help=_FOLDER_HELP.get(option, "default: %(default)s"),
            )
        _add_output_option(command)


def _add_maintenance_commands(add: AddCommand) -> None:
    erase_parser = add("erase-customers", _erase_customers, "warehouse", "successor")
    erase_parser.add_argument(
        "--ids", help="Parquet with a customer_id; by default all deleted ones"
    )
    _add_output_option(add("repair-keys", _repair_keys, "warehouse"))
    add("partition-sales", _partition_sales, "warehouse", "target")
    compact_parser = add("compact", _compact, "table", "target")
    compact_parser.add_argument("partition", help="column with one subfolder per value")
    compact_parser.add_argument("sort_by", help="column that orders each file")
    compact_warehouse_parser = add("compact-warehouse", _compact_warehouse, "warehouse")
    compact_warehouse_parser.add_argument(
        "tables", nargs="*", help="names of the tables; by default all"
    )
    _add_output_option(compact_warehouse_parser)
    expired_parser = add("expired", _list_expired_files, "table")
    expired_parser.add_argument(
        "keep_from", type=int, help="the oldest delivery to keep readable"
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="new folder for all rows as Parquet; else shows 20"
    )
