"""Test helpers for inspecting results and query plans and comparing results with DuckDB."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import create_literal_df
from tillhouse.session import materialize

QUERY_GUIDE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def get_sample_path(name: str) -> str:
    """Return the path of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def at(text: str) -> datetime:
    """Parse a 2026 timestamp given without its year, such as ``01-31`` or ``01-31 12:30``."""
    return datetime.fromisoformat(f"2026-{text}")


def create_stored_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a file-backed DataFrame so that Spark plans a file scan, as it would in a real job."""
    return materialize(create_literal_df(spark, rows, schema), "test-rows")


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset for order-independent comparison, with floats rounded."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_duckdb(input_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the directory's Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_duckdb_rows(input_dir: str, statement: str) -> list[tuple]:
    """Return only the rows from :func:`run_duckdb`."""
    return run_duckdb(input_dir, statement)[1]


def diff_against_sql(
    rows: DataFrame, input_dir: str, statement: str
) -> dict[str, Counter]:
    """Return missing and surplus rows versus the SQL result, on its columns. Empty if they match."""
    columns, expected_rows = run_duckdb(input_dir, statement)
    actual = bag(rows, *columns)
    expected = bag(expected_rows)
    differences = {"missing": expected - actual, "surplus": actual - expected}
    return {kind: diff for kind, diff in differences.items() if diff}


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan().executedPlan())


def measure_shuffle(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run a job and return its shuffle write ``rows`` and ``bytes``, and disk bytes ``spilled``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # In long sessions, Spark evicts skipped stages first. They never ran, so they wrote nothing.
    retained_stage_ids = filter(
        tracker.getStageInfo, {n for info in jobs for n in info.stageIds}
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    stage_metrics = (
        Counter(
            rows=s.shuffleWriteRecords(),
            bytes=s.shuffleWriteBytes(),
            spilled=s.diskBytesSpilled(),
        )
        for s in stages
    )
    return sum(stage_metrics, Counter())


def get_documented_columns(query: Callable) -> list[tuple[str, str]]:
    """Return a query's column names and types as documented in the query guide."""
    section_pattern = rf"### \[{query.__name__}\].*?```text(.*?)```"
    schema_text = re.search(section_pattern, QUERY_GUIDE_PATH.read_text(), re.DOTALL)[1]
    return [tuple(column.split()) for column in re.split(r",\s", schema_text)]
