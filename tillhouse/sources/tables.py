"""Versioned Parquet tables that are safe to read during a write.

Spark cannot overwrite a Parquet folder that it is reading, and a failed overwrite would leave
a partial table. Each write therefore goes to a new folder, then commits a small manifest listing
the folders of that version. Nothing is ever deleted, which keeps earlier versions readable;
:meth:`Table.expired` lists the paths that are safe to delete.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType

from tillhouse.frames import ColumnNames, names, create_literal_df
from tillhouse.operators.joins import split_by_key_bitmap
from tillhouse.operators.skew import fits_in_one_task
from tillhouse.session import IDS_PER_RANGE, PARQUET_OPTIONS, map_concurrently
from tillhouse.sources import files

# (existing rows or None before the first write, changes, key) -> merged rows that replace them
MergeFn = Callable[[DataFrame | None, DataFrame, ColumnNames], DataFrame]
# (partition rows, partition folders) -> rows in an optimized layout, or None to skip the rewrite
LayoutFn = Callable[[DataFrame, list[str]], DataFrame | None]
# The number of invalid rows by reason.
ViolationCounts = Mapping[str, int]

_ID_RANGE = "id_range"
# Range numbers wrap around at this value, which caps the number of partitions in a table.
_MAX_RANGES = 4096
# Maximum files per task in a large merge; above this, rows are shuffled by range before writing.
_FILES_PER_TASK = 16
_DATA_FOLDER = re.compile(r"v(?P<version>-?\d+)-[0-9a-f]{12}")
# A marker file is a manifest or a rollback tombstone. A version's latest revision takes precedence.
_MARKER = re.compile(r"(?P<version>-?\d+)\.(?P<revision>\d+)\.(json|withdrawn)")


class _Manifest(NamedTuple):
    """Metadata for one version. ``ranges`` is the SQL id-range partition expression, if any."""

    schema: StructType
    folders: list[str]
    ranges: str | None = None


class Table:
    """A versioned table that supports one writer at a time.

    The caller assigns version numbers, normally by run. Writing a version that the table has
    already reached is a no-op, which makes every job built on it idempotent and resumable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # A manifest's data is immutable, so scans are cached to list its files only once.
        self._scans: dict[str, DataFrame] = {}
        self._listed: dict[int, str] = {}

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def versions(self) -> list[int]:
        """Return all committed version numbers in ascending order."""
        return list(self._markers())

    def latest(self, as_of: int | None = None) -> int | None:
        """Return the latest version at or before ``as_of``, or None if there is none."""
        return self._newest(as_of)[0]

    def next_version(self) -> int:
        """Return the version number that follows the latest one."""
        return (self.latest() or 0) + 1

    def has_reached(self, version: int) -> bool:
        """Return whether this version, or a later one, is committed."""
        return any(committed >= version for committed in self.versions())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of version ``as_of``."""
        return self._rows(self._stored(as_of)[1])

    def read_if_any(self, as_of: int | None = None) -> DataFrame | None:
        """Like :meth:`read`, but return None if no version had been committed yet."""
        _, marker = self._newest(as_of)
        return None if marker is None else self._rows(marker)

    def folders(self) -> list[str]:
        """Return the data folder paths of the latest version."""
        _, marker = self._newest()
        return (
            []
            if marker is None
            else list(map(self._at, self._contents(marker).folders))
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. ``version`` defaults to the next version."""
        if version is None:
            version = self.next_version()
        if not self.has_reached(version):
            self._publish(version, _Manifest(df.schema, [self._store(df, version)]))

    def replace_if_sound(
        self,
        df: DataFrame,
        columns: Sequence[str],
        validate: Callable[[DataFrame], ViolationCounts],
    ) -> ViolationCounts:
        """Write ``df``, validate the output, and publish ``columns`` if there are no violations."""
        version = self.next_version()
        folders = [self._store(df, version)]
        violations = validate(self._scan(df.schema, folders))
        if not violations:
            self._publish(version, _Manifest(df.select(*columns).schema, folders))
        return violations

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` without rewriting existing files."""
        latest, marker = self._newest()
        if latest is None or latest < version:
            existing_folders = [] if marker is None else self._contents(marker).folders
            self._publish(
                version,
                _Manifest(df.schema, [*existing_folders, self._store(df, version)]),
            )

    def merge(
        self, changes: DataFrame, key: ColumnNames, version: int, merge_fn: MergeFn
    ) -> None:
        """Write ``merge_fn(existing, changes, key)``, which must leave all other keys unchanged.

        The table is partitioned by ranges of the key's first column, and only partitions with a
        change are read and rewritten. Within them, unchanged rows bypass ``merge_fn`` and its
        shuffles, so ``merge_fn`` receives either all rows of a key or none of them.
        """
        latest, marker = self._newest()
        if latest is not None and latest >= version:
            return
        manifest = None if marker is None else self._contents(marker)
        range_expr = (
            manifest.ranges
            if manifest and manifest.ranges
            else _id_range_sql(changes, names(key)[0])
        )
        # A single partition is always rewritten, which saves the scan for affected partitions.
        is_single_partition = (
            manifest and manifest.ranges and len(manifest.folders) == 1
        )
        affected = (
            {_basename(manifest.folders[0])}
            if is_single_partition
            else _range_folders(changes, range_expr)
        )
        retained = []
        existing_df = None
        unchanged_df = None
        if manifest:
            retained = [
                folder
                for folder in manifest.folders
                if manifest.ranges and _basename(folder) not in affected
            ]
            existing_df = self._scan(
                manifest.schema, sorted({*manifest.folders} - {*retained})
            )
            if (
                manifest.ranges
                and len(retained) < len(manifest.folders)
                and not fits_in_one_task(existing_df)
            ):
                existing_df, unchanged_df = split_by_key_bitmap(
                    existing_df, changes, names(key)[0]
                )

        merged_df = merge_fn(existing_df, changes, key)
        folder = _new_folder_name(version)
        output_df = merged_df.withColumn(_ID_RANGE, expr(range_expr))
        if _would_fragment(changes, len(affected)):
            # Rebalance, or every task would write a small file to every partition.
            output_df = output_df.hint("rebalance", _ID_RANGE)
        if unchanged_df is not None:
            passthrough_df = unchanged_df.withColumn(_ID_RANGE, expr(range_expr))
            output_df = output_df.unionByName(passthrough_df, allowMissingColumns=True)
            merged_df = output_df.drop(_ID_RANGE)
        self._write(output_df, folder, _ID_RANGE)
        self._publish(
            version,
            _Manifest(
                merged_df.schema, [*retained, *self._ranges_in(folder)], range_expr
            ),
        )

    def rearrange(self, layout_fn: LayoutFn) -> bool:
        """Recommit the latest version with partitions rewritten; return whether any were."""
        version, marker = self._stored()
        schema, folders, range_expr = self._contents(marker)
        target = _new_folder_name(version + 1)

        def rewrite(partition: list[str]) -> list[str]:
            df = layout_fn(
                self._scan(schema, partition), list(map(self._at, partition))
            )
            if df is None:
                return partition
            folder = f"{target}/{_basename(partition[0])}" if range_expr else target
            self._write(df, folder)
            return [folder]

        partitions = [[folder] for folder in folders] if range_expr else [folders]
        new_folders = [
            folder
            for part in map_concurrently(self.spark, partitions, rewrite)
            for folder in part
        ]
        if new_folders != folders:
            self._publish(version, _Manifest(schema, new_folders, range_expr))
        return new_folders != folders

    def copy_to(
        self, target: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Copy every version to a new table, applying ``transform`` to the rows.

        ``transform`` may change values, but not keys or row counts. A folder shared by several
        versions is copied once.
        """
        copied: set[str] = set()
        for version, marker in self._markers().items():
            manifest = self._contents(marker)
            pending = sorted({*manifest.folders} - copied)
            for root_folder, folders in groupby(
                pending, lambda folder: folder.split("/")[0]
            ):
                df = transform(self._scan(manifest.schema, list(folders)))
                if manifest.ranges:
                    df = df.withColumn(_ID_RANGE, expr(manifest.ranges))
                target._write(df, root_folder, manifest.ranges and _ID_RANGE)
            copied.update(pending)
            target._publish(version, manifest)

    def withdraw(self, from_version: int) -> None:
        """Roll back ``from_version`` and later versions, newest first, so they can be rewritten."""
        for version in reversed(self.versions()):
            if version >= from_version:
                self._mark(version, "withdrawn", "")

    def expired(self, keep_from: int) -> list[str]:
        """List the markers and folders not needed by any read as of ``keep_from`` or later.

        Includes orphaned folders from failed writes, but never a write that may be in progress.
        """
        oldest = self._stored(keep_from)[0]
        latest = self.latest()
        markers = {
            marker for version, marker in self._markers().items() if version >= oldest
        }
        referenced = {
            folder for marker in markers for folder in self._contents(marker).folders
        }
        referenced_roots = {folder.split("/")[0] for folder in referenced}
        paths = [marker for version, _, marker in self._revisions() if version < oldest]
        for folder in sorted(set(files.list_names(self.spark, self.path)) - referenced):
            folder_match = _DATA_FOLDER.fullmatch(folder)
            if folder in referenced_roots:
                paths += sorted(set(self._ranges_in(folder)) - referenced)
            elif folder_match and int(folder_match["version"]) <= latest:
                paths.append(folder)
        return list(map(self._at, paths))

    def _at(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _revisions(self) -> list[tuple[int, int, str]]:
        matches = map(
            _MARKER.fullmatch, files.list_names(self.spark, self._at("_versions"))
        )
        return sorted(
            (int(match["version"]), int(match["revision"]), f"_versions/{match[0]}")
            for match in filter(None, matches)
        )

    def _markers(self) -> dict[int, str]:
        latest_markers = {version: marker for version, _, marker in self._revisions()}
        markers = {
            version: marker
            for version, marker in latest_markers.items()
            if marker.endswith(".json")
        }
        self._listed = markers
        return markers

    def _newest(self, as_of: int | None = None) -> tuple[int | None, str | None]:
        cached_markers = self._listed
        markers = cached_markers if as_of in cached_markers else self._markers()
        version = max((v for v in markers if as_of is None or v <= as_of), default=None)
        return version, markers.get(version)

    def _stored(self, as_of: int | None = None) -> tuple[int, str]:
        version, marker = self._newest(as_of)
        if marker is None:
            suffix = "" if as_of is None else f" up to {as_of}"
            raise FileNotFoundError(f"{self.path} has no stored version{suffix}")
        return version, marker

    def _rows(self, marker: str) -> DataFrame:
        if marker not in self._scans:
            schema, folders, _ = self._contents(marker)
            self._scans[marker] = self._scan(schema, folders)
        return self._scans[marker]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema.toNullable())
        return self.spark.read.schema(schema).parquet(*map(self._at, folders))

    def _store(self, df: DataFrame, version: int) -> str:
        folder = _new_folder_name(version)
        self._write(df, folder)
        return folder

    def _write(
        self, df: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        df.write.options(**PARQUET_OPTIONS).parquet(
            self._at(folder), partitionBy=partition_by
        )

    def _ranges_in(self, folder: str) -> list[str]:
        entries = sorted(files.list_names(self.spark, self._at(folder)))
        return [
            f"{folder}/{name}" for name in entries if name.startswith(f"{_ID_RANGE}=")
        ]

    def _contents(self, marker: str) -> _Manifest:
        manifest = _Manifest(
            **json.loads(files.read_text(self.spark, self._at(marker)))
        )
        return manifest._replace(schema=StructType.fromJson(manifest.schema))

    def _publish(self, version: int, manifest: _Manifest) -> None:
        payload = manifest._asdict() | {"schema": manifest.schema.jsonValue()}
        self._mark(version, "json", json.dumps(payload))

    def _mark(self, version: int, extension: str, text: str) -> None:
        revision = max(
            (r + 1 for v, r, _ in self._revisions() if v == version), default=0
        )
        files.write_text_atomic(
            self.spark, self._at(f"_versions/{version}.{revision}.{extension}"), text
        )
        self._listed = {}


def _id_range_sql(df: DataFrame, column: str) -> str:
    """Return SQL for an id's range. Recent ids are clustered, so a batch affects few ranges."""
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    id_expr = f"coalesce(`{column}`, 0)" if is_integral else f"xxhash64(`{column}`)"
    return f"pmod({id_expr} DIV {IDS_PER_RANGE.of(df.sparkSession)}, {_MAX_RANGES})"


def _range_folders(df: DataFrame, range_expr: str) -> set[str]:
    return {
        f"{_ID_RANGE}={range_id}"
        for (range_id,) in df.selectExpr(range_expr).distinct().collect()
    }


def _would_fragment(changes: DataFrame, num_ranges: int) -> bool:
    """Return whether one file per task and range would produce too many or undersized files."""
    num_files = num_ranges * changes.sparkSession.sparkContext.defaultParallelism
    return num_ranges > _FILES_PER_TASK or (
        num_ranges > 1 and fits_in_one_task(changes, num_files)
    )


def _new_folder_name(version: int) -> str:
    return f"v{version}-{uuid.uuid4().hex[:12]}"


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]
