"""Schemas of the six tables in the retail source database and of their change feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A source column. ``max_length`` is the string length limit, in code points."""

    name: str
    type: DataType
    max_length: int | None = None


BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)

# CDC metadata preceding the source columns: log position, operation (I/U/D), batch, arrival time.
FEED_FIELDS = (
    Field("change_seq", BIGINT),
    Field("op", TEXT),
    Field("batch_no", INT),
    Field("arrived_at", TIMESTAMP),
)

# Audit columns at the end of every source table.
AUDIT_FIELDS = (
    Field("created_timestamp", TIMESTAMP),
    Field("updated_timestamp", TIMESTAMP),
    Field("is_active", TEXT, 1),
)


@dataclass(frozen=True)
class Entity:
    """A source table. Its first field is the primary key."""

    name: str
    singular: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _build_schema(self.fields)

    @property
    def feed_name(self) -> str:
        return f"{self.singular}_changes"

    @property
    def feed_schema(self) -> StructType:
        return _build_schema(FEED_FIELDS + self.fields)

    @property
    def silver_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def dimension_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def surrogate_key(self) -> str:
        return f"{self.singular}_sk"

    def undeclared(self, columns: list[str]) -> list[str]:
        """Return the given columns that are in neither the table schema nor the feed schema."""
        return [name for name in columns if name.lower() not in self.feed_schema.names]


def _build_schema(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


# The source database's columns, types and length limits, in table order.
CUSTOMERS = Entity(
    "customers",
    "customer",
    (
        Field("customer_id", BIGINT),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("email", TEXT, 255),
        Field("phone", TEXT, 50),
        Field("city", TEXT, 100),
        Field("province", TEXT, 100),
        Field("country", TEXT, 100),
        *AUDIT_FIELDS,
    ),
)
STORES = Entity(
    "stores",
    "store",
    (
        Field("store_id", BIGINT),
        Field("store_name", TEXT, 255),
        Field("city", TEXT, 100),
        Field("province", TEXT, 100),
        Field("country", TEXT, 100),
        *AUDIT_FIELDS,
    ),
)
PRODUCTS = Entity(
    "products",
    "product",
    (
        Field("product_id", BIGINT),
        Field("product_name", TEXT, 255),
        Field("category", TEXT, 100),
        Field("brand", TEXT, 100),
        Field("price", PRICE),
        *AUDIT_FIELDS,
    ),
)
EMPLOYEES = Entity(
    "employees",
    "employee",
    (
        Field("employee_id", BIGINT),
        Field("store_id", BIGINT),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("email", TEXT, 255),
        Field("job_title", TEXT, 100),
        Field("salary", PRICE),
        *AUDIT_FIELDS,
    ),
)
ORDERS = Entity(
    "orders",
    "order",
    (
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("store_id", BIGINT),
        Field("order_timestamp", TIMESTAMP),
        Field("payment_method", TEXT, 50),
        Field("order_status", TEXT, 50),
        Field("total_amount", TOTAL),
        *AUDIT_FIELDS,
    ),
)
ORDER_ITEMS = Entity(
    "order_items",
    "order_item",
    (
        Field("order_item_id", BIGINT),
        Field("order_id", BIGINT),
        Field("product_id", BIGINT),
        Field("quantity", INT),
        Field("unit_price", PRICE),
        Field("line_amount", TOTAL),
        *AUDIT_FIELDS,
    ),
)

# Listed in initial load order: parent tables before their children.
ENTITIES = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
MASTER_DATA = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES)
SALES_ENTITIES = (ORDERS, ORDER_ITEMS)
FACT_DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
FACT_SOURCES = (*SALES_ENTITIES, *FACT_DIMENSIONS)
# Entities whose silver tables allow schema evolution and accept any new source column.
OPEN_ENDED_ENTITIES = (EMPLOYEES, ORDERS, ORDER_ITEMS)

# (child, parent) pairs. The foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (EMPLOYEES, STORES),
    (ORDERS, CUSTOMERS),
    (ORDERS, STORES),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
)


def foreign_keys(entity: Entity) -> list[str]:
    """Return the entity's foreign key columns."""
    return [parent.key for child, parent in FOREIGN_KEYS if child == entity]
