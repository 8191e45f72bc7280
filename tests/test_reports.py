"""Tests that warehouse reports match the reference SQL run against the source feeds."""

from __future__ import annotations

import pytest

from tests.made_up import write_inputs
from tests.support import diff_against_sql
from tillhouse.analytics import sql as analytics_sql
from tillhouse.catalog import REPORTS
from tillhouse.entities import ENTITIES
from tillhouse.history import sql as history_sql
from tillhouse.maintenance import sql as maintenance_sql
from tillhouse.plans import sql as plans_sql
from tillhouse.plans.backfill import backfill
from tillhouse.plans.state import get_last_complete_state
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import sql as quality_sql

REFERENCE_SQL = {
    "checks": quality_sql.QUALITY_REPORT,
    "missing-values": quality_sql.CHECK_NOT_NULL,
    "broken-references": quality_sql.CHECK_RELATIONSHIPS,
    "broken-rules": quality_sql.CHECK_VALUE_RULES,
    "incomplete-lines": quality_sql.CHECK_WIDE_KEYS,
    "unbalanced-orders": quality_sql.CHECK_ORDER_TOTALS,
    "line-adjustments": maintenance_sql.ORDER_TOTAL_ADJUSTMENTS,
    "unknown-keys": quality_sql.UNKNOWN_MEMBER_REPORT,
    "stand-in-members": maintenance_sql.INFERRED_MEMBERS,
    "histories": quality_sql.DIMENSION_HEALTH,
    "version-usage": plans_sql.REFRESH_RESUME,
    "census": f"FROM ({plans_sql.WAREHOUSE_REFRESH}) QUALIFY batch_no = max(batch_no) OVER ()",
    "category-sales": analytics_sql.CATEGORY_SALES_MONTHLY,
    "province-moves": analytics_sql.SALES_THEN_AND_NOW,
    "price-variance": analytics_sql.PRICE_VARIANCE,
    "payroll": analytics_sql.STORE_PAYROLL_MONTHLY,
    "backlog": analytics_sql.ORDER_BACKLOG,
    "staff-periods": history_sql.EMPLOYEE_STORE_TIMELINE,
}
# These queries read the current source rows, whereas the matching reports read the silver tables.
CURRENT_STATE_SQL = {
    "grain": analytics_sql.GRAIN_PROFILE,
    "customer-sales": analytics_sql.CUSTOMER_SALES,
    "store-rollup": analytics_sql.STORE_SALES_ROLLUP,
    "best-sellers": analytics_sql.TOP_PRODUCTS,
    "sales-trend": analytics_sql.STORE_SALES_TREND,
    "retention": analytics_sql.COHORT_RETENTION,
    "linked-accounts": analytics_sql.CUSTOMER_IDENTITY_CLUSTERS,
    "buyers": """SELECT store_id, strftime(order_timestamp, '%Y-%m') AS order_month,
            count(*) AS order_count, count(DISTINCT customer_id) AS buyers
        FROM order_changes WHERE customer_id + store_id NOTNULL AND order_timestamp NOTNULL
        GROUP BY CUBE (store_id, order_month)""",
    "order-quantiles": """SELECT store_id, count(*) AS order_count,
            quantile_disc(total_amount, 0.5) AS p50
        FROM order_changes WHERE total_amount NOTNULL GROUP BY store_id""",
}


@pytest.fixture(scope="module")
def stored(spark, hostile):
    warehouse = Warehouse.scratch(spark)
    run = backfill(warehouse, hostile)
    with pytest.raises(FileNotFoundError, match="no run has completed"):
        get_last_complete_state(warehouse)
    run.build_wide()
    run.build_fact()
    return get_last_complete_state(warehouse)


@pytest.fixture(scope="module")
def silver_as_feeds(stored, tmp_path_factory):
    """Write the silver tables as insert-only change feeds and return their directory."""
    feeds = {
        entity.feed_name: [
            {**row.asDict(), "change_seq": change_seq, "op": "I"}
            for change_seq, row in enumerate(stored.silver(entity).collect())
        ]
        for entity in ENTITIES
    }
    return write_inputs(tmp_path_factory.mktemp("silver"), feeds)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(stored, hostile, silver_as_feeds, name):
    input_dir = silver_as_feeds if name in CURRENT_STATE_SQL else hostile
    reference_sql = {**REFERENCE_SQL, **CURRENT_STATE_SQL}[name]
    assert not diff_against_sql(REPORTS[name](stored), input_dir, reference_sql)
