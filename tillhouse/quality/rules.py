"""Row-level validation rules. Quality gates check only keys and totals and don't enforce these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.frames import union_all
from tillhouse.operators.checks import explode_violations
from tillhouse.plans.replay import Replay
from tillhouse.plans.state import WarehouseState

# Predicates that each row must satisfy, by rule name. As in a SQL CHECK constraint, nulls pass.
_EMAIL_RULE = {"email_form": r"email RLIKE '\\A[^@ ]+@[^@ ]+\\z'"}
COMMON_RULES = {
    "active_flag": "is_active IN ('Y', 'N')",
    "updated_after_created": "updated_timestamp >= created_timestamp",
}
TABLE_RULES = {
    CUSTOMERS: _EMAIL_RULE,
    PRODUCTS: {"positive_price": "price > 0"},
    EMPLOYEES: {**_EMAIL_RULE, "positive_salary": "salary > 0"},
    ORDERS: {
        "known_status": (
            "order_status IN ('Pending', 'Shipped', 'Completed', 'Cancelled', 'Returned')"
        ),
        "total_not_negative": "total_amount >= 0",
    },
    ORDER_ITEMS: {
        "positive_quantity": "quantity > 0",
        "line_adds_up": "line_amount = quantity * unit_price",
    },
}


def broken_rules(state: WarehouseState) -> DataFrame:
    """Return one row per rule violation in silver, scanning each table once."""

    def find_violations(entity: Entity) -> DataFrame:
        rules = COMMON_RULES | TABLE_RULES.get(entity, {})
        violation_conditions = {name: ~expr(rule) for name, rule in rules.items()}
        return explode_violations(
            state.silver(entity), violation_conditions, "rule"
        ).select(
            lit(entity.silver_name).alias("table_name"),
            "rule",
            col(entity.key).alias("row_id"),
            "loaded_batch",
        )

    return union_all(map(find_violations, ENTITIES))


def check_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return silver rows with invalid values, such as ``line_amount != quantity * unit_price``."""
    return broken_rules(Replay.of(spark, source, ENTITIES))
