"""The state of the warehouse after a run, as read by reports and data quality checks.

:class:`StoredState` reads the tables written by a refresh. Without a stored warehouse,
:class:`tillhouse.plans.replay.Replay` derives the same tables directly from the feeds.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.entities import (
    CUSTOMERS,
    FACT_DIMENSIONS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    STORES,
    Entity,
    foreign_keys,
)
from tillhouse.operators.intervals import point_in_time_join
from tillhouse.operators.joins import join_children
from tillhouse.operators.skew import HotKeys, find_hot_keys, add_null_hot_key
from tillhouse.plans.models import (
    LINE_KEY,
    SALES_INPUTS,
    select_fact_inputs,
    with_surrogate_keys,
)
from tillhouse.plans.warehouse import Warehouse


class WarehouseState(ABC):
    """A consistent view of the silver tables, dimensions and the order lines derived from them."""

    @abstractmethod
    def silver(self, entity: Entity) -> DataFrame:
        """Return the silver table, which holds the latest loaded row per key."""

    @abstractmethod
    def dimension(self, entity: Entity) -> DataFrame:
        """Return the entity's SCD2 dimension."""

    @abstractmethod
    def hot_keys(self, entity: Entity, column: str) -> HotKeys:
        """Return the hot keys of a silver table's foreign key column."""

    @abstractmethod
    def most_versions(self) -> int:
        """Return an upper bound on versions per dimension member, used only to choose a query plan."""

    def hot_sales_keys(self) -> dict[str, HotKeys]:
        """Return the hot customer, store, order and product keys in the sales tables, by column."""
        return {
            key: self.hot_keys(e, key)
            for e in SALES_ENTITIES
            for key in foreign_keys(e)
        }

    def fact_dimensions(self) -> dict[Entity, DataFrame]:
        """Return the three dimensions referenced by the fact table."""
        return {entity: self.dimension(entity) for entity in FACT_DIMENSIONS}

    def lines(
        self, orders: DataFrame | None = None, items: DataFrame | None = None
    ) -> DataFrame:
        """Left-join orders to their items' ids and measures. Inputs default to the silver tables."""
        items = self.silver(ORDER_ITEMS) if items is None else items
        return join_children(
            self.silver(ORDERS) if orders is None else orders,
            items.select(*SALES_INPUTS[ORDER_ITEMS]),
            "order_id",
            spread_by="order_item_id",
            hot=self.hot_keys(ORDER_ITEMS, "order_id"),
        )

    def as_ordered(
        self, df: DataFrame, entity: Entity, extra_columns: Iterable[str] = ()
    ) -> DataFrame:
        """Add the dimension's surrogate key and ``extra_columns`` as of ``order_timestamp``.

        ``df`` holds order lines for product lookups, and orders for customer and store lookups.
        """
        if entity == PRODUCTS:
            # Each order without items yields a line with a null product id, so null can be a hot key.
            row_key = LINE_KEY
            hot_keys = add_null_hot_key(self.hot_keys(ORDER_ITEMS, entity.key), df)
        else:
            row_key = ORDERS.key
            hot_keys = self.hot_keys(ORDERS, entity.key)
        return point_in_time_join(
            df,
            self.dimension(entity),
            entity.key,
            "order_timestamp",
            [entity.surrogate_key, *extra_columns],
            spread_by=row_key,
            hot=hot_keys,
            most_versions=self.most_versions(),
        )

    def keyed_lines(
        self, orders: DataFrame | None = None, items: DataFrame | None = None
    ) -> DataFrame:
        """Return :meth:`lines` with their three surrogate keys, null where no version matches."""
        orders = self.silver(ORDERS) if orders is None else orders
        keyed_orders = self.as_ordered(self.as_ordered(orders, STORES), CUSTOMERS)
        return self.as_ordered(self.lines(keyed_orders, items), PRODUCTS)


@dataclass(frozen=True)
class StoredState(WarehouseState):
    """The stored warehouse tables as of batch ``batch_no``."""

    warehouse: Warehouse
    batch_no: int

    def silver(self, entity: Entity) -> DataFrame:
        return self.warehouse.silver(entity).read(self.batch_no)

    def dimension(self, entity: Entity) -> DataFrame:
        return self.warehouse.dimension(entity).read(self.batch_no)

    def wide(self) -> DataFrame:
        """Read the wide table."""
        return self.warehouse.wide.read(self.batch_no)

    def fact(self) -> DataFrame:
        """Read the order-item fact table."""
        return self.warehouse.fact.read(self.batch_no)

    def hot_keys(self, entity: Entity, column: str) -> HotKeys:
        return find_hot_keys(self.silver(entity), column)

    def most_versions(self) -> int:
        # Batch numbers start at 1, and each batch adds at most one version per member.
        return self.batch_no

    def keyed_wide(self, entities: Iterable[Entity] = FACT_DIMENSIONS) -> DataFrame:
        """Return the wide table's fact input columns with the given dimensions' surrogate keys."""
        wide_df = self.wide()
        dimensions = {entity: self.dimension(entity) for entity in entities}
        return with_surrogate_keys(
            select_fact_inputs(wide_df), dimensions, self.most_versions(), wide_df
        )


def get_last_complete_state(warehouse: Warehouse) -> StoredState:
    """Return the state as of the last run that wrote the fact table.

    A failed quality gate leaves silver ahead of gold. In this state the two are still consistent.
    """
    batch_no = warehouse.fact.latest()
    if batch_no is None:
        raise FileNotFoundError(
            f"no run has completed the warehouse in {warehouse.root}"
        )
    return StoredState(warehouse, batch_no)
