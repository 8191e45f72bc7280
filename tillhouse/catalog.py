"""Registry of feed queries, warehouse reports, streaming jobs and scorers that run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, lines, sketches, star, stores
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, SALES_ENTITIES, STORES
from tillhouse.history import timelines
from tillhouse.learning import cancellations, segments
from tillhouse.maintenance import adjustments, repairs
from tillhouse.plans import operations
from tillhouse.plans.state import StoredState
from tillhouse.quality import audits, findings, rules, suite
from tillhouse.sources.feeds import Feeds
from tillhouse.streaming import figures, logs, matching, states
from tillhouse.streaming.triggered import Job

# A query takes a SparkSession and the path to the change feeds.
Query = Callable[[SparkSession, str], DataFrame]

# Packages scanned during query discovery.
_QUERY_PACKAGES = (
    "analytics history ingest learning maintenance plans quality streaming".split()
)

# Reports read only the stored warehouse, never the feeds, so they reflect what has been loaded.
REPORTS: dict[str, Callable[[StoredState], DataFrame]] = {
    "census": lambda state: operations.census(state.warehouse, [state.batch_no]),
    "checks": suite.check_warehouse,
    "missing-values": findings.missing_values,
    "broken-references": findings.broken_references,
    "broken-rules": rules.broken_rules,
    "incomplete-lines": lambda state: suite.incomplete_lines(state.wide()),
    "unbalanced-orders": lambda state: suite.unbalanced_orders(state.wide()),
    "line-adjustments": adjustments.adjust_lines,
    "unknown-keys": audits.explain_unknown_keys,
    "stand-in-members": repairs.stand_in_members,
    "histories": audits.examine_histories,
    "version-usage": operations.version_usage,
    "grain": lambda state: lines.count_grain(state.wide()),
    "customer-sales": lambda state: lines.aggregate_customer_sales(state.wide()),
    "category-sales": star.sales_by_category,
    "province-moves": star.sales_by_province_move,
    "price-variance": star.paid_against_list_price,
    "payroll": star.payroll_against_orders,
    "backlog": star.backlog_by_day,
    "staff-periods": timelines.staff_periods,
    "store-rollup": lambda state: stores.roll_up_stores(
        *map(state.silver, (*SALES_ENTITIES, STORES))
    ),
    "best-sellers": lambda state: stores.best_sellers(
        *map(state.silver, (*SALES_ENTITIES, PRODUCTS))
    ),
    "sales-trend": lambda state: stores.sales_trend(state.silver(ORDERS)),
    "buyers": lambda state: sketches.estimate_buyers(state.silver(ORDERS)),
    "order-quantiles": lambda state: sketches.estimate_order_quantiles(
        state.silver(ORDERS)
    ),
    "retention": lambda state: customers.compute_cohort_retention(state.silver(ORDERS)),
    "linked-accounts": lambda state: customers.linked_accounts(state.silver(CUSTOMERS)),
}

STREAM_JOBS: dict[str, Job] = {
    "bronze": states.ingest_landed_changes,
    "customer-history": states.keep_customer_history,
    "order-log": logs.log_order_changes,
    "order-lines": matching.join_order_lines,
    "reconciliation": matching.reconcile_orders,
    "store-totals": figures.keep_store_totals,
    "hourly-orders": figures.keep_hourly_orders,
    "feed-monitor": figures.monitor_feeds,
}

# A scorer applies a saved model to the current state of the feeds.
SCORERS: dict[str, Callable[[Feeds, PipelineModel], DataFrame]] = {
    "segments": segments.assign_segments,
    "cancellations": cancellations.score_orders,
}


def find_queries() -> dict[str, Query]:
    """Return all public warehouse functions that require only ``(spark, source)``, by name."""
    queries = {}
    for module in _iter_warehouse_modules():
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and _is_query(member):
                queries[name] = member
    return queries


def _iter_warehouse_modules() -> Iterator[ModuleType]:
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and not function.__name__.startswith("_")
