"""Tests for merges into a table with many partitions, which must match a full-table merge."""

from __future__ import annotations

import pytest

from tests.support import get_physical_plan
from tillhouse.operators.changes import apply_changes
from tillhouse.plans.models import FACT_COLUMNS, LINE_KEY
from tillhouse.session import IDS_PER_RANGE
from tillhouse.sources.tables import Table

_TIMESTAMP_EXPR = "make_timestamp_ntz(2026, 1, 10 * copy + delivery, 0, 0, 0)"
_LEDGER_COLUMNS = "item_count priced_items item_total has_order customer_id total_amount written_in".split()
_SALES_COLUMNS = (
    "batch_no",
    "order_item_count",
    "total_sales",
    "count_change",
    "sales_change",
)


@pytest.fixture(scope="module")
def fragmenting(spark):
    """Return a session with ten IDs per table partition and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(IDS_PER_RANGE.name, 10)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_hot_key_changes_are_deduplicated_before_shuffle(spark):
    changes_df = spark.range(0, 100, 1, 4).selectExpr(
        "id % 2 AS key", "id AS change_seq"
    )
    pre_shuffle_plan = get_physical_plan(
        apply_changes(changes_df, changes_df, "key")
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
