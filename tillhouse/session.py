"""Spark session utilities: configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Parquet v2 delta-encodes ids and timestamps, which differ little between adjacent rows.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Setting:
    """An integer Spark config option that tunes plans and file layout without affecting results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: a key with fewer rows than this is never split across tasks.
HOT_KEY_ROWS = Setting("spark.tillhouse.hotKeyRows", 100_000)
# Number of consecutive ids per range partition of a merged table. Fixed at table creation.
IDS_PER_RANGE = Setting("spark.tillhouse.idsPerRange", 1 << 24)
# Maximum on-disk table size for which the library adds a broadcast hint.
BROADCAST_BYTES = Setting("spark.tillhouse.broadcastBytes", 10 * 1024 * 1024)
# Keys with more versions than this use a time-bucketed lookup instead of a linear scan.
SHORT_HISTORY_VERSIONS = Setting("spark.tillhouse.shortHistoryVersions", 256)
# Soft limit on the values (rows x columns) a compaction sorts at once. Each takes about 16 bytes.
VALUES_PER_SORT = Setting("spark.tillhouse.valuesPerSort", 1 << 25)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource sizing are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Each refresh compiles a few hundred stages; keep them cached for the next refresh.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column costs more than planning small jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    An application's folders lie together, so that they can be cleared once it has ended.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        base_dir = sc.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/tillhouse/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size
    statistics. ``dense`` applies the same compression and encoding as table files, which suits
    large inputs but lowers the planner's size estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    writer = df.write.options(**PARQUET_OPTIONS) if dense else df.write
    writer.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all before raising the first error."""
    jobs = list(jobs)
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``job`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, [partial(job, item) for item in items])


def run_pipelined(
    spark: SparkSession,
    items: Sequence[Item],
    steps: Sequence[Callable[[Item], object]],
) -> None:
    """Run items through the steps as a pipeline, each item one step behind the previous item.

    Different steps run concurrently, but each processes items in order and one at a time, as in
    a sequential run.
    """
    for tick in range(len(items) + len(steps) - 1):
        ready = [
            (step, tick - lag)
            for lag, step in enumerate(steps)
            if 0 <= tick - lag < len(items)
        ]
        run_concurrently(spark, [partial(step, items[index]) for step, index in ready])
