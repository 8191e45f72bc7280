"""End-to-end CLI tests covering arguments, written tables, console output and exit codes."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import FeedBuilder, format_csv_line
from tests.support import at, bag
from tillhouse.cli import main
from tillhouse.entities import CUSTOMERS, ENTITIES, FACT_DIMENSIONS, ORDERS
from tillhouse.functions.keys import UNKNOWN
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import Table


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a valid batch followed by a batch containing an order with a null ``store_id``."""
    builder = FeedBuilder()
    builder.members(1, 1, "01-10")
    builder.sale(1, 1, "02-01")
    builder.sale(2, 2, "02-02", store_id=None)
    return builder.write(tmp_path_factory.mktemp("feeds"))


@pytest.fixture(scope="module")
def warehouse(spark, source):
    """Return a warehouse refreshed with both batches. Batch 2 fails its first quality gate."""
    warehouse = Warehouse.scratch(spark)
    assert run("refresh", source, warehouse.root, "--batch", 1, "--retries", 0) == 0
    assert run("refresh", source, warehouse.root, "--retries", 0) == 1
    return warehouse


@pytest.fixture
def landing(source, tmp_path):
    feed_dir = tmp_path / "landing" / ORDERS.feed_name
    feed_dir.mkdir(parents=True)
    shutil.copy(f"{source}/{ORDERS.feed_name}.parquet", feed_dir)
    return feed_dir.parent


@pytest.fixture
def output_of(spark, tmp_path_factory):
    def run_and_read_output(*args):
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        assert run(*args, "--output", output_dir) == 0
        return spark.read.parquet(str(output_dir))

    return run_and_read_output


def test_refresh_reports_failed_quality_gate_and_check(
    source, warehouse, capsys, caplog
):
    assert run("refresh", source, warehouse.root, "--retries", 0) == 1
    assert "batch 2: checks failed in silver_technical_test" in capsys.readouterr().out
    assert (
        "batch 2: check silver_orders not_null store_id has 1 failures" in caplog.text
    )
    assert [warehouse.dimension(entity).latest() for entity in FACT_DIMENSIONS] == [
        1,
        1,
        1,
    ]


def test_report_uses_last_complete_run_unless_batch_is_specified(warehouse, output_of):
    assert bag(output_of("report", "customer-sales", warehouse.root)) == bag(
        [(1, 1, Decimal(5))]
    )
    assert output_of("report", "missing-values", warehouse.root).isEmpty()
    missing_values = output_of("report", "missing-values", warehouse.root, "--batch", 2)
    assert bag(missing_values) == bag([("silver_orders", "store_id", 2, 2)])


def test_read_supports_time_travel_by_batch(warehouse, output_of):
    orders_path = warehouse.silver(ORDERS).path
    assert output_of("read", orders_path).count() == 2
    assert output_of("read", orders_path, "--batch", 1).count() == 1


def test_sql_supports_time_travel_across_all_layers(warehouse, output_of):
    views = ["bronze_orders", "silver_orders", "fact_orders", "audit_source_freshness"]
    count_sql = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    assert bag(output_of("sql", warehouse.root, count_sql)) == bag([(2, 2, 1, 12)])
    assert bag(output_of("sql", warehouse.root, count_sql, "--batch", 1)) == bag(
        [(1, 1, 1, 6)]
    )


def test_queries_are_listed_and_run_by_name(source, output_of, capsys):
    assert run("list") == 0
    assert "customer_sales: The number of lines" in capsys.readouterr().out
    assert bag(output_of("query", "customer_sales", source)) == bag(
        [(1, 2, Decimal(10))]
    )


def test_backfill_without_gates_loads_fact_but_reports_failure(spark, source, tmp_path):
    assert run("backfill", source, tmp_path, "--no-gates") == 1
    assert Warehouse(spark, str(tmp_path)).fact.read().count() == 2


def test_rebuild_requires_batch_option(source, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("refresh", source, tmp_path, "--rebuild")
    assert exc_info.value.code == 2
    assert "--rebuild needs --batch" in capsys.readouterr().err


def test_job_errors_return_distinct_exit_code(spark, source, tmp_path, caplog):
    assert run("refresh", source, tmp_path, "--batch", 3) == 3
    assert "has no delivery 3" in caplog.text
    assert run("report", "checks", tmp_path) == 3
    assert run("query", "sales_lines", tmp_path) == 3
    assert run("catch-up", source, tmp_path, "2026-06-05", "2026-06-02") == 3
    assert not list(tmp_path.iterdir())


def test_catch_up_records_run_date_for_each_version(spark, source, tmp_path):
    assert run("catch-up", source, tmp_path, "2026-06-02", "2026-06-05") == 0
    assert bag(Table(spark, str(tmp_path)).read(), "run_date", "valid_from") == bag(
        [(date(2026, 6, 2), at("02-01")), (date(2026, 6, 3), at("02-02"))]
    )


def test_stream_restart_is_idempotent(spark, landing, tmp_path):
    for _ in range(2):
        assert (
            run(
                "stream",
                "order-log",
                landing,
                tmp_path / "tables",
                tmp_path / "progress",
            )
            == 0
        )
    assert Table(spark, f"{tmp_path}/tables/order_log").read().count() == 2


def test_streamed_orders_use_warehouse_surrogate_keys(
    spark, warehouse, landing, tmp_path
):
    assert (
        run(
            "stream-keys",
            warehouse.root,
            landing,
            tmp_path / "out",
            tmp_path / "progress",
        )
        == 0
    )
    keyed_orders = Table(spark, f"{tmp_path}/out/keyed_order_changes").read()
    expected_sk = warehouse.fact.read().first().store_sk
    assert bag(keyed_orders, "order_id", "store_sk") == bag(
        [(1, expected_sk), (2, UNKNOWN)]
    )


def test_snapshot_exports_load_to_gold_without_change_log(spark, tmp_path):
    builder = FeedBuilder()
    feeds_dir = tmp_path / "feeds"
    builder.members(1, 1, "01-10")
    builder.change(CUSTOMERS, 1, 2, "01-10")
    builder.sale(1, 1, "01-20")

    def export_and_capture():
        for entity in ENTITIES:
            lines = [
                "header",
                *[
                    format_csv_line(row, entity)
                    for row in builder.tables[entity.feed_name]
                ],
            ]
            (tmp_path / f"{entity.name}.csv").write_text("\n".join(lines))
        assert run("load-csv", tmp_path, tmp_path / "raw") == 0
        assert run("capture", tmp_path / "raw", feeds_dir) == 0

    export_and_capture()
    builder.tables[CUSTOMERS.feed_name].clear()
    builder.change(CUSTOMERS, 2, 1, "02-01", city="Newtown")
    builder.sale(2, 2, "02-02")
    export_and_capture()
    assert run("capture", tmp_path / "raw", feeds_dir) == 0
    assert bag(
        Feeds(spark, str(feeds_dir)).changes(CUSTOMERS), "batch_no", "op", "customer_id"
    ) == bag([(1, "I", 1), (1, "I", 2), (2, "U", 1), (2, "D", 2)])

    assert run("refresh", feeds_dir, tmp_path / "dw", "--retries", 0) == 0
    gold = Warehouse(spark, f"{tmp_path}/dw")
    joined_df = gold.fact.read().join(gold.dimension(CUSTOMERS).read(), "customer_sk")
    assert gold.fact.versions() == [1, 2]
    assert bag(joined_df, "order_id", "customer_city") == bag(
        [(1, None), (2, "Newtown")]
    )


def test_compaction_writes_one_file_per_small_partition(spark, tmp_path):
    spark.range(0, 40, 1, 4).selectExpr("id", "id % 2 AS part").write.parquet(
        f"{tmp_path}/old"
    )
    assert run("compact", tmp_path / "old", tmp_path / "new", "part", "id") == 0
    assert len(list(tmp_path.glob("new/*/part-*"))) == 2


def test_compaction_supports_warehouse_tables(warehouse, tmp_path):
    orders_path = warehouse.silver(ORDERS).path
    assert run("compact", orders_path, tmp_path / "new", "store_id", "order_id") == 0
    assert len(list(tmp_path.glob("new/*/part-*"))) == 2


def test_query_accepts_parameters_as_options(source, output_of):
    date_options = ["--start", "2026-02-02", "--end", "2026-02-03"]
    assert bag(
        output_of("query", "sales_between", source, *date_options), "order_id"
    ) == bag([(2,)])
    tracked_options = ["--tracked", "city", "phone"]
    history = output_of(
        "query", "customer_history_by_content", source, *tracked_options
    )
    assert history.columns[:3] == ["customer_id", "city", "phone"]


def test_job_writes_tables_to_target_and_is_idempotent(spark, source, tmp_path):
    for _ in range(2):
        assert (
            run("query", "customer_sales_incremental", source, "--target", tmp_path)
            == 0
        )
    totals = Table(spark, f"{tmp_path}/customer_sales")
    assert totals.versions() == [1, 2]
    assert bag(totals.read(), "customer_id", "total_sales") == bag([(1, Decimal(10))])


def test_refresh_can_merge_fact_and_publish_change_feed(spark, source, tmp_path):
    options = ["--no-gates", "--merge-fact", "--change-feed", "orders", "--retries", 0]
    assert run("refresh", source, tmp_path, *options) == 1
    warehouse = Warehouse(spark, str(tmp_path))
    expected = bag([(1, "insert", 1), (2, "insert", 2)])
    assert (
        bag(warehouse.audit("fact_changes").read(), "batch_no", "action", "order_id")
        == expected
    )
    change_feed = warehouse.audit("silver_orders_changes").read()
    assert bag(change_feed, "batch_no", "change_type", "order_id") == expected
    assert set(bag(warehouse.audit("gold_fact_test").read(), "status")) == {("pass",)}


def test_repair_keys_copies_table_unchanged_without_early_arriving_facts(
    warehouse, output_of
):
    assert output_of("repair-keys", warehouse.root).isEmpty()
    assert bag(warehouse.table("gold", "fact_orders_repaired").read()) == bag(
        warehouse.fact.read()
    )


def test_sales_are_partitioned_by_month(warehouse, tmp_path):
    assert run("partition-sales", warehouse.root, tmp_path / "months") == 0
    assert [partition.name for partition in tmp_path.glob("months/order_*")] == [
        "order_month=2026-02"
    ]


def test_expired_files_are_listed_but_not_deleted(warehouse, capsys):
    orders = warehouse.silver(ORDERS)
    assert run("expired", orders.path, 2) == 0
    assert f"{orders.path}/v1-" in capsys.readouterr().out
    assert orders.read(1).count() == 1


@pytest.mark.parametrize(
    ("query", "scorer", "columns"),
    [
        ("customer_segments", "segments", ["customer_id", "segment"]),
        ("cancellation_risk", "cancellations", ["order_id", "risk"]),
    ],
)
def test_saved_model_reproduces_original_predictions(
    sample, output_of, tmp_path, query, scorer, columns
):
    original_predictions = output_of("query", query, sample, "--target", tmp_path)
    reloaded_predictions = output_of("score", scorer, sample, tmp_path / "model")
    assert not original_predictions.isEmpty()
    assert bag(original_predictions, *columns) <= bag(reloaded_predictions, *columns)
