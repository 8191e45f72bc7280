"""Warehouse storage layout: one directory per layer under a common root."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillhouse.entities import ENTITIES, MASTER_DATA, ORDERS, Entity
from tillhouse.ingest.bronze import read_live_rows
from tillhouse.session import new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.tables import Table

# Entities that have an SCD Type 2 dimension.
DIMENSIONS = (*MASTER_DATA, ORDERS)


@dataclass(frozen=True)
class Warehouse:
    """Catalog of warehouse tables. Each run uses its batch number as the table version."""

    spark: SparkSession
    root: str
    _tables: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        """Return the table with the given layer and name."""
        path = f"{self.root}/{layer}/{name}"
        return self._tables.setdefault(path, Table(self.spark, path))

    def bronze(self, entity: Entity) -> Table:
        """Return the bronze table, which holds the source table's current state."""
        return self.table("bronze", entity.name)

    def silver(self, entity: Entity) -> Table:
        """Return the silver table, which holds the latest loaded row for every id ever loaded."""
        return self.table("silver_technical", entity.silver_name)

    @property
    def wide(self) -> Table:
        """Order items denormalized with their order and the latest customer, product and store."""
        return self.table("silver_business", "one_big_table")

    def dimension(self, entity: Entity) -> Table:
        """Return the entity's SCD Type 2 dimension table."""
        return self.table("gold", entity.dimension_name)

    @property
    def fact(self) -> Table:
        """The order item fact table, keyed to the dimension versions valid at order time."""
        return self.table("gold", "fact_orders")

    def audit(self, name: str) -> Table:
        """Return an audit table that each run appends to, such as one layer's check results."""
        return self.table("audit", name)

    def layers(self) -> dict[str, list[Table]]:
        """Return the 13 silver and gold tables, grouped by the stage that writes them."""
        return {
            "silver_technical": [self.silver(entity) for entity in ENTITIES],
            "silver_business": [self.wide],
            "gold_dimensional": [self.dimension(entity) for entity in DIMENSIONS],
            "gold_fact": [self.fact],
        }

    def models(self) -> dict[str, Table]:
        """Return the 13 silver and gold tables by name, in dependency order."""
        return {
            table.name: table for tables in self.layers().values() for table in tables
        }

    def tables(self) -> dict[str, Table]:
        """Return all tables by name: ``bronze_*``, then ``audit_*``, then the :meth:`models`."""
        bronze = {f"bronze_{entity.name}": self.bronze(entity) for entity in ENTITIES}
        audit_names = files.list_names(self.spark, f"{self.root}/audit")
        return (
            bronze
            | {f"audit_{name}": self.audit(name) for name in audit_names}
            | self.models()
        )

    def stored_names(self) -> list[tuple[str, str]]:
        """List the layer and name of each table under the root, whichever job wrote it."""
        layers = [
            name
            for name in files.list_names(self.spark, self.root)
            if name[0] not in "_."
        ]
        return sorted(
            (layer, name)
            for layer in layers
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        )

    def withdrawn(self) -> list[int]:
        """Return the withdrawn batch numbers, which refreshes must skip."""
        markers = files.list_names(self.spark, f"{self.root}/_withdrawn")
        return [int(marker) for marker in markers if marker.lstrip("-").isdigit()]

    def record_withdrawal(self, batch_no: int) -> None:
        """Write a marker file that excludes a batch from all later refreshes."""
        files.write_text_atomic(self.spark, f"{self.root}/_withdrawn/{batch_no}", "")

    def register_views(self, as_of: int | None = None) -> None:
        """Register all :meth:`tables` as temp views, at the latest version or as of a given run."""
        for name, table in self.tables().items():
            if table.latest(as_of) is None:
                continue
            df = table.read(as_of)
            if name.startswith("bronze_"):
                df = read_live_rows(table, as_of).drop("change_seq", "op", "written_in")
            df.createOrReplaceTempView(name)
