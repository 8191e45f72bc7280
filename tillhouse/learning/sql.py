"""DuckDB reference SQL for testing frequent product sets, the only ML result that is exact."""

from __future__ import annotations

from tillhouse.entities import ORDER_ITEMS
from tillhouse.sql import current, query, union

_MIN_SUPPORT_FILTER = """
    QUALIFY count(*) OVER (PARTITION BY products)
        >= greatest(5, ceil((SELECT baskets FROM total) / 1000))"""

FREQUENT_PRODUCT_SETS = query(
    f"""SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
            count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
        FROM ({union(f"FROM sets_of_{size}" for size in (1, 2, 3, 4))}) GROUP BY products""",
    current(ORDER_ITEMS),
    {
        "contents": """
            SELECT DISTINCT order_id, [product_id] AS products FROM current_order_items
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL""",
        "total": "SELECT count(DISTINCT order_id) AS baskets FROM contents",
        "sets_of_1": f"FROM contents {_MIN_SUPPORT_FILTER}",
    },
    {f"sets_of_{size}": f"""
            FROM (
                SELECT order_id, s.products || p.products AS products
                FROM sets_of_{size - 1} s JOIN sets_of_1 p USING (order_id)
                WHERE p.products[1] > s.products[-1])
            {_MIN_SUPPORT_FILTER}""" for size in (2, 3, 4)},
)
