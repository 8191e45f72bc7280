"""Builders for test input datasets. All names, addresses and data errors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import at
from tillhouse.entities import (
    BIGINT,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    INT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    TEXT,
    TIMESTAMP,
    Entity,
    Field,
)
from tillhouse.functions.times import OPEN_END

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_ADDRESS_FIELDS = {"city": _TEXT, "province": _TEXT, "country": _TEXT}
SCHEMAS = {
    **{entity.feed_name: to_arrow_schema(entity.feed_schema) for entity in ENTITIES},
    "csv_records": pa.schema(
        {"record_id": pa.int64()}
        | dict.fromkeys(["export_name", "table_name", "file_name"], _TEXT)
        | {"line_no": pa.int32(), "line_text": _TEXT}
    ),
    "legacy_customer_versions": pa.schema(
        {
            "version_id": pa.int64(),
            "customer_id": pa.int64(),
            **_ADDRESS_FIELDS,
            "is_active": _TEXT,
        }
        | {"valid_from": _TIME, "valid_to": _TIME}
    ),
    "customer_extract": pa.schema(
        {"customer_id": pa.int64()}
        | dict.fromkeys(["first_name", "last_name", "email", "loyalty_tier"], _TEXT)
        | {"loyalty_points": pa.int32(), **_ADDRESS_FIELDS}
        | {"created_timestamp": _TIME, "updated_timestamp": _TIME, "is_active": _TEXT}
    ),
}


def write_inputs(directory: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


class FeedBuilder:
    """Build CDC feeds one change record at a time."""

    def __init__(self):
        self.tables: dict[str, list[dict]] = {
            entity.feed_name: [] for entity in ENTITIES
        }

    def change(
        self,
        entity: Entity,
        batch_no: int,
        row_id: int,
        updated_at: str | None,
        **overrides,
    ) -> dict:
        """Append and return a change record. Defaults to an insert created on 1 January."""
        feed = self.tables[entity.feed_name]
        feed.append(
            {
                "change_seq": 10 * (len(feed) + 1),
                "op": "I",
                "batch_no": batch_no,
                "arrived_at": at("06-01") + timedelta(days=batch_no),
                entity.key: row_id,
                "created_timestamp": at("01-01"),
                "updated_timestamp": updated_at and at(updated_at),
                **overrides,
            }
        )
        return feed[-1]

    def members(self, batch_no: int, member_id: int, updated_at: str) -> None:
        """Add a customer, product, store and employee that share the same ID."""
        for entity in (CUSTOMERS, PRODUCTS, STORES):
            self.change(entity, batch_no, member_id, updated_at)
        self.change(EMPLOYEES, batch_no, member_id, updated_at, store_id=member_id)

    def sale(
        self,
        batch_no: int,
        order_id: int,
        ordered_at: str,
        total: str = "5",
        **overrides,
    ) -> None:
        """Add an order with one line item of amount 5. Dimension IDs default to 1."""
        header = {
            "customer_id": 1,
            "store_id": 1,
            "order_timestamp": at(ordered_at),
            **overrides,
        }
        self.change(
            ORDERS,
            batch_no,
            order_id,
            ordered_at,
            total_amount=Decimal(total),
            **header,
        )
        item = {
            "order_id": order_id,
            "product_id": 1,
            "quantity": 1,
            "line_amount": Decimal(5),
        }
        self.change(ORDER_ITEMS, batch_no, order_id, ordered_at, **item)

    def write(self, directory: Path) -> str:
        """Write the feeds and return the directory path."""
        return write_inputs(directory, self.tables)


# Per feed: (batch numbers, change count, ID upper bound). Stores start late; all feeds skip batches.
_FEED_SIZES = {
    CUSTOMERS: ([1, 2, 5], 150, 30),
    STORES: ([2, 5], 30, 6),
    PRODUCTS: ([1, 2, 5], 90, 15),
    EMPLOYEES: ([1, 5], 60, 15),
    ORDERS: ([1, 2, 5], 300, 80),
    ORDER_ITEMS: ([1, 2, 5], 500, 250),
}
_EDGE_CASE_STRINGS = [
    "Ash",
    "ash",
    " Ash ",
    "",
    "  ",
    'a,"b"',
    "Zoë",
    "Zoë",
    "İ",
    "UNKNOWN",
    "🙂",
]
_VALUES_BY_COLUMN = {
    "order_status": [
        "Pending",
        " pending",
        "Shipped",
        "COMPLETED",
        "Cancelled ",
        "Returned",
        "",
    ],
    "email": [
        "",
        " ",
        *[f"{name}{n}@example.com" for name in ("a", " A") for n in range(25)],
    ],
    "phone": [
        "",
        "n/a",
        *[f"{prefix}{n}" for prefix in ("555-01", "(555) 01") for n in range(25)],
    ],
    "is_active": ["Y", "N"],
}
# In New York, the first timestamp falls in the DST gap and the second in the DST overlap.
_EDGE_CASE_TIMESTAMPS = [at("03-08 02:30"), at("11-01 01:30"), at("06-01"), at("07-01")]


def write_fuzz_inputs(directory: Path, seed: int) -> str:
    """Write random inputs that meet only the feed contract: non-null IDs, identical duplicates."""
    rng = random.Random(seed)
    tables = {entity.feed_name: _generate_feed(rng, entity) for entity in ENTITIES}
    # Add a batch that contains no duplicates but is entirely superseded by an earlier batch.
    stale_change = {**tables["customer_changes"][0], "change_seq": 0, "batch_no": 3}
    tables["customer_changes"] += [
        stale_change,
        {**stale_change, "change_seq": 10**6, "batch_no": 1},
    ]
    tables["legacy_customer_versions"] = [
        _generate_legacy_version(rng, n) for n in range(200)
    ]
    tables["customer_extract"] = [
        {
            **_generate_source_row(rng, CUSTOMERS, 5),
            "customer_id": n,
            "loyalty_points": n % 3 or None,
        }
        for n in range(20, 40)
    ]
    tables["csv_records"] = _generate_csv_records(rng, tables)
    return write_inputs(directory, tables)


def _generate_feed(rng: random.Random, entity: Entity) -> list[dict]:
    batches, num_changes, id_limit = _FEED_SIZES[entity]
    rows = []
    for index in range(num_changes):
        in_order_batch = batches[index * len(batches) // num_changes]
        batch_no = in_order_batch if rng.random() < 0.8 else rng.choice(batches)
        op = rng.choice("IIIIUUUD")
        days = batch_no * rng.choice([0, 1, 7])
        half_hours = rng.randrange(8)
        arrived_at = at("10-01 12:00") + timedelta(days, minutes=30 * half_hours)
        change = {
            "change_seq": index + 1,
            "op": op,
            "batch_no": batch_no,
            "arrived_at": arrived_at,
        }
        values = {} if op == "D" else _generate_source_row(rng, entity, batch_no)
        rows += [
            {**values, **change, entity.key: _generate_skewed_id(rng, id_limit)}
        ] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_skewed_id(rng: random.Random, id_limit: int) -> int:
    """Return a random ID, forcing the hot key 1 a third of the time."""
    return 1 if rng.random() < 1 / 3 else rng.randrange(-1, id_limit)


def _generate_timestamp(rng: random.Random, until_day: int) -> datetime:
    if rng.random() < 0.1:
        candidates = [ts for ts in _EDGE_CASE_TIMESTAMPS if ts.month * 30 <= until_day]
        return rng.choice(candidates or [at("01-01")])
    micros = rng.choice([0, 0, 0, 120_000, 1])
    return at("01-01") + timedelta(rng.randrange(0, until_day, 10), microseconds=micros)


def _generate_source_row(rng: random.Random, entity: Entity, batch_no: int) -> dict:
    def generate_value(field: Field) -> object:
        if field.type == BIGINT:
            return _generate_skewed_id(
                rng,
                next(_FEED_SIZES[e][2] for e in ENTITIES if e.key == field.name) + 2,
            )
        if field.type == TEXT:
            return rng.choice(_VALUES_BY_COLUMN.get(field.name, _EDGE_CASE_STRINGS))
        if field.type == TIMESTAMP:
            day_limits = {"created_timestamp": 120, "updated_timestamp": 60 * batch_no}
            return _generate_timestamp(rng, day_limits.get(field.name, 340))
        return (
            rng.randrange(-1, 4)
            if field.type == INT
            else Decimal(rng.randrange(-1, 5)) / 4
        )

    return {
        field.name: None if rng.random() < 0.1 else generate_value(field)
        for field in entity.fields
    }


def _generate_legacy_version(rng: random.Random, version_id: int) -> dict:
    start = _generate_timestamp(rng, 340)
    end_candidates = [
        start,
        start - timedelta(3),
        start + timedelta(10),
        _generate_timestamp(rng, 340),
        OPEN_END,
    ]
    bounds = {"valid_from": start, "valid_to": rng.choice(end_candidates)}
    row = {
        "customer_id": _generate_skewed_id(rng, 30),
        "city": rng.choice(_EDGE_CASE_STRINGS[:2]),
        **bounds,
    }
    return {"version_id": version_id} | {
        k: v for k, v in row.items() if rng.random() > 0.08
    }


def _generate_csv_records(
    rng: random.Random, tables: Mapping[str, Sequence[dict]]
) -> list[dict]:
    """Generate a clean CSV export and a dump of the first batch with some corrupted lines."""
    corruptions = [
        lambda line: line + ",",
        lambda line: line[: len(line) // 2],
        lambda line: line.replace(",", ',"', 1),
        lambda line: line.replace("2026-0", "2026-3", 1),
        lambda line: " " + line,
        lambda line: "9" * 19 + line.lstrip("-"),
        lambda line: line + "YY",
        lambda line: line[line.index(",") :],
        lambda line: "",
    ]
    records = []
    for entity in ENTITIES:
        rows = [row for row in tables[entity.feed_name] if row["op"] != "D"]
        clean_lines = [
            format_csv_line(row, entity)
            for row in {row[entity.key]: row for row in rows}.values()
        ]
        dump_lines = [
            format_csv_line(row, entity) for row in rows if row["batch_no"] == 1
        ]
        dump_lines = [
            rng.choice(corruptions)(line) if rng.random() < 0.3 else line
            for line in dump_lines
        ]
        for export, lines in [("clean/1", clean_lines), ("origin", dump_lines)]:
            metadata = {
                "export_name": export,
                "table_name": entity.name,
                "file_name": entity.name,
            }
            numbered_lines = enumerate(["any header", *lines], start=1)
            records += [
                {**metadata, "line_no": line_no, "line_text": line}
                for line_no, line in numbered_lines
            ]
    return [
        {"record_id": record_id, **record} for record_id, record in enumerate(records)
    ]


def format_csv_line(row: Mapping[str, object], entity: Entity) -> str:
    """Format a source row as a CSV line, quoting fields only where needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row.get(name)) for name in entity.columns)
