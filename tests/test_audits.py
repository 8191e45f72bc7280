"""Tests for CDC anomalies, value rules, content-based history, backlog and revenue reconciliation."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

from tests.made_up import FeedBuilder
from tests.support import at, bag, get_physical_plan
from tillhouse.analytics.lines import sales_between, sales_since
from tillhouse.analytics.star import order_backlog
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.history.content import customer_history_by_content
from tillhouse.ingest.anomalies import change_log_anomalies
from tillhouse.maintenance.adjustments import order_total_adjustments
from tillhouse.quality.audits import revenue_bridge
from tillhouse.quality.rules import check_value_rules


def test_anomalies_are_reported_once_despite_duplicate_changes(either, tmp_path):
    builder = FeedBuilder()
    builder.change(CUSTOMERS, 1, 1, "01-10", op="U")
    builder.change(CUSTOMERS, 3, 1, "01-10", op="U")
    builder.change(CUSTOMERS, 2, 1, "01-09", op="U")
    builder.change(CUSTOMERS, 2, 1, None, op="D")
    builder.change(CUSTOMERS, 2, 1, "01-01")
    builder.change(CUSTOMERS, 2, 2, "01-01")
    builder.tables[CUSTOMERS.feed_name] *= 2
    anomalies = change_log_anomalies(either, builder.write(tmp_path))
    assert bag(anomalies, "change_seq", "anomaly") == bag(
        [
            (10, "no_insert"),
            (20, "stamp_unchanged"),
            (30, "stamp_backdated"),
            (30, "overtook"),
            (50, "revived"),
        ]
    )


def test_value_rules_report_multiple_violations_per_row_and_ignore_nulls(
    spark, tmp_path
):
    builder = FeedBuilder()
    # These email addresses are synthetic.
    for row_id, email in enumerate(["a@example.com", " a@example.com", None]):
        builder.change(CUSTOMERS, 1, row_id, None, email=email)
    for row_id, quantity in enumerate([2, -2, None]):
        amounts = {"unit_price": Decimal("1.50"), "line_amount": Decimal(3)}
        builder.change(ORDER_ITEMS, 1, row_id, "01-01", quantity=quantity, **amounts)
    assert bag(
        check_value_rules(spark, builder.write(tmp_path)), "rule", "row_id"
    ) == bag([("email_form", 1), ("positive_quantity", 1), ("line_adds_up", 1)])


def test_history_versions_on_content_change_and_leaves_gap_after_delete(
    spark, tmp_path
):
    builder = FeedBuilder()
    builder.change(CUSTOMERS, 1, 1, "01-10", city="Oldtown")
    builder.change(CUSTOMERS, 2, 1, "02-10", city="Oldtown")
    builder.change(CUSTOMERS, 3, 1, None, city="Newtown")
    builder.change(CUSTOMERS, 4, 1, None, op="D")
    builder.change(CUSTOMERS, 5, 1, "01-01", city="Newtown")
    history = customer_history_by_content(spark, builder.write(tmp_path))
    assert bag(history, "city", "valid_from", "valid_to", "end_reason") == bag(
        [
            ("Oldtown", at("06-02"), "2026-06-04 00:00:00", "changed"),
            ("Newtown", at("06-04"), "2026-06-05 00:00:00", "deleted"),
            ("Newtown", at("06-06"), "9999-12-31 00:00:00", "open"),
        ]
    )


def test_backlog_transfers_when_order_changes_store(spark, tmp_path):
    builder = FeedBuilder()
    builder.sale(1, 1, "02-01", order_status="Pending")
    builder.sale(2, 1, "02-02", order_status=" shipped")
    builder.sale(3, 1, "02-03", order_status="Shipped", store_id=2)
    builder.sale(4, 1, "02-04", order_status="Completed", store_id=2)
    expected = [(1, 1, 1), (1, 3, 0), (2, 3, 1), (2, 4, 0)]
    assert bag(order_backlog(spark, builder.write(tmp_path))) == bag(
        (store_id, date(2026, 2, day), count, Decimal(5 * count))
        for store_id, day, count in expected
    )


def test_adjusted_line_amounts_sum_exactly_to_header_total(either, tmp_path):
    builder = FeedBuilder()
    orders = {1: (4, [1, 1, 1, None]), 2: (-1, [0, 0]), 3: (3, [1, 2]), 4: (None, [1])}
    for order_id, (total, amounts) in orders.items():
        builder.change(ORDERS, 1, order_id, None, total_amount=total)
        for item_id, amount in enumerate(amounts, start=10 * order_id):
            builder.change(
                ORDER_ITEMS, 1, item_id, None, order_id=order_id, line_amount=amount
            )
    adjustments = order_total_adjustments(either, builder.write(tmp_path))
    expected = {10: "1.33", 11: "1.33", 12: "1.34", 20: "-0.50", 21: "-0.50"}
    assert bag(adjustments, "order_item_id", "adjusted_amount") == bag(
        (item_id, Decimal(amount)) for item_id, amount in expected.items()
    )


def test_revenue_bridge_steps_sum_to_fact_total(spark, hostile):
    *steps, fact = revenue_bridge(spark, hostile).orderBy("step_no").collect()
    assert all(step["items"] for step in steps)
    assert sum(step.amount for step in steps) == fact.amount


def test_time_range_filter_is_pushed_down_and_reflects_updates(either, tmp_path):
    builder = FeedBuilder()
    for order_id, day in enumerate(["06-05", "06-06", "06-07", "05-01", "05-02"], 1):
        builder.sale(1, order_id, day)
    builder.sale(2, 1, "05-20")
    builder.sale(2, 5, "06-20")
    builder.change(ORDER_ITEMS, 2, 2, "07-01", order_id=4)
    builder.change(ORDER_ITEMS, 2, 4, "07-01", order_id=3)
    source = builder.write(tmp_path)
    lines = sales_since(either, source)
    assert bag(lines, "order_id", "order_item_id") == bag(
        [(2, None), (3, 3), (3, 4), (5, 5)]
    )
    for query in (sales_since, sales_between):
        plan = get_physical_plan(query(either, source))
        assert "GreaterThanOrEqual(order_timestamp" in plan
        assert "LeftSemi" in plan.split("WindowGroupLimit [order_item_id")[-1]
