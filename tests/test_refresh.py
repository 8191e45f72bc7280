"""Tests for warehouse refresh: history rules, quality gates, restarts and repairs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from hashlib import md5

import pytest

from tests.made_up import FeedBuilder
from tests.support import at, bag
from tillhouse.analytics import lines
from tillhouse.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SALES_ENTITIES,
)
from tillhouse.plans import models
from tillhouse.plans.builds import iter_silver_runs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.quarantine import publish_or_quarantine_orders
from tillhouse.sources.feeds import Feeds


def key(member_id, timestamp):
    return md5(f"{member_id}||{at(timestamp)}".encode()).hexdigest()


def get_scan_metadata(df):
    return df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()


def test_silver_rebuild_does_not_propagate_change_to_dimension(spark, tmp_path):
    builder = FeedBuilder()
    builder.change(CUSTOMERS, 1, 1, "01-10", city="Oldtown")
    builder.change(CUSTOMERS, 2, 1, "02-10", city="Newtown")
    for run in iter_silver_runs(
        Feeds(spark, builder.write(tmp_path)), CUSTOMERS, rebuild_last=True
    ):
        run.merge_dimension(CUSTOMERS)
    assert bag(run.silver(CUSTOMERS), "city") == bag([("Newtown",)])
    assert bag(run.warehouse.dimension(CUSTOMERS).read(), "customer_city") == bag(
        [("Oldtown",)]
    )


def test_every_order_is_published_or_quarantined_with_all_its_items(
    spark, sample, tmp_path
):
    feeds = Feeds(spark, sample)
    warehouse = Warehouse(spark, str(tmp_path))
    publish_or_quarantine_orders(feeds, warehouse)
    all_items = bag(
        warehouse.table("quarantine", "items_without_order").read(),
        *ORDER_ITEMS.columns,
    )
    all_orders = bag([])
    for layer in ("published", "quarantine"):
        orders_df, items_df = (
            warehouse.table(layer, e.name).read() for e in SALES_ENTITIES
        )
        assert not items_df.isEmpty()
        assert items_df.join(orders_df, "order_id", "left_anti").isEmpty()
        all_orders += bag(orders_df, *ORDERS.columns)
        all_items += bag(items_df, *ORDER_ITEMS.columns)
    assert (all_orders, all_items) == (
        bag(feeds.current(ORDERS)),
        bag(feeds.current(ORDER_ITEMS)),
    )
