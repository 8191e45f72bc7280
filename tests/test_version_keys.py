"""Tests that sales lines get their dimension versions' surrogate keys without shuffling derivable keys."""

from __future__ import annotations

from tests.support import at, bag, create_stored_df, measure_shuffle
from tillhouse.entities import CUSTOMERS, PRODUCTS
from tillhouse.functions.keys import surrogate_key
from tillhouse.plans.models import with_surrogate_keys

VALIDITY_EXPRS = [
    "TIMESTAMP_NTZ'2026-01-01' AS valid_from",
    "TIMESTAMP_NTZ'2027-01-01' AS valid_to",
]
TIMESTAMP_COLUMN = "customer_updated_timestamp"


def build_keyed_lines(customers, num_customers):
    """Build one synthetic line per customer id, with surrogate keys from ``customers`` and one product."""
    spark = customers.sparkSession
    lines = spark.range(num_customers).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "0L AS product_id",
        "TIMESTAMP_NTZ'2026-02-01' AS order_timestamp",
    )
    products = spark.range(1).selectExpr(
        "id AS product_id", "'p' AS product_sk", *VALIDITY_EXPRS
    )
    dimensions = {
        CUSTOMERS: customers.selectExpr("*", *VALIDITY_EXPRS),
        PRODUCTS: products,
    }
    return with_surrogate_keys(lines, dimensions, 1, lines)


def test_preserves_derived_imported_and_null_surrogate_keys(either):
    schema = f"customer_id bigint, {TIMESTAMP_COLUMN} timestamp_ntz"
    versions = create_stored_df(
        either, schema, [(0, at("03-08 02:30:00.000001")), (1, None)]
    )
    derived_keys = versions.withColumn(
        "customer_sk", surrogate_key("customer_id", TIMESTAMP_COLUMN)
    )
    non_derived_rows = [(2, at("01-05"), "imported"), (3, at("01-05"), None)]
    customers = derived_keys.union(
        create_stored_df(either, f"{schema}, customer_sk string", non_derived_rows)
    )
    lines = build_keyed_lines(customers, 5)
    assert lines.columns[4:] == ["customer_sk", "product_sk"]
    expected = bag(customers, "customer_id", "customer_sk") + bag([(4, None)])
    assert bag(lines, "customer_id", "customer_sk") == expected


def test_surrogate_key_derivable_from_timestamp_is_not_shuffled(large):
    num_rows = 20_000
    timestamp_expr = f"TIMESTAMP_NTZ'2026-01-05' AS {TIMESTAMP_COLUMN}"
    versions = large.range(num_rows).selectExpr("id AS customer_id", timestamp_expr)

    def get_shuffle_bytes(*key_cols: str) -> int:
        lines = build_keyed_lines(
            versions.withColumn("customer_sk", surrogate_key(*key_cols)), num_rows
        )
        return measure_shuffle(large, lines.collect)["bytes"]

    assert (
        get_shuffle_bytes("customer_id", TIMESTAMP_COLUMN)
        < get_shuffle_bytes("customer_id") - 32 * num_rows
    )
