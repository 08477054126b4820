"""Helpers for Spark sessions, shared scratch space, caching and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location, ScratchFolder

# The jobs rely on these settings for performance, not for correctness.
JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can produce when cleaning a table.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Additional tuning for sessions used only by this library.
DEDICATED_SESSION_SETTINGS = {
    # Prefer shuffled hash joins to sort-merge joins when runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cached rows are mostly random ids, so compression costs time without saving space.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Reduce query planning overhead, which accounts for much of a job's run time in local mode.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = Lock()


def start_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs, with the Spark UI disabled.

    The jobs also work in any other session.

    Args:
        local_cores: Number of cores to use in local mode. Omit when using ``spark-submit``.
        settings: Spark settings that extend or override the library's defaults.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        "spark.ui.enabled", "false"
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_job_settings(spark, {**JOB_SETTINGS, **DEDICATED_SESSION_SETTINGS})
    return spark


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    return applied_keys


@contextmanager
def job_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings like :func:`apply_job_settings`, for the duration of a short ``with`` block."""
    with _SETTINGS_LOCK:
        applied_keys = apply_job_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Raises:
        RuntimeError: On a cluster that names no such folder. A local session falls back to the
            machine's temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return ScratchFolder(spark, base_dir, purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so that reusing it avoids recomputation.

    The copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(scratch_folder(rows.sparkSession, "step"), rows)


@contextmanager
def staged(rows: DataFrame, within: Location | None = None) -> Iterator[DataFrame]:
    """Stage a DataFrame like :func:`materialize`, but delete the copy on exit. Intended for long-running jobs.

    The copy is written to a new folder under ``within``, or in shared scratch space by default.
    """
    spark = rows.sparkSession
    with (
        ScratchFolder(spark, within.path, "step")
        if within
        else scratch_folder(spark, "step")
    ) as folder:
        yield _write_and_read_back(folder, rows)


def _write_and_read_back(folder: ScratchFolder, rows: DataFrame) -> DataFrame:
    target = folder / "rows"
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.pattern)


def scanned_bytes(scan: DataFrame) -> int:
    """Return the total input size of a plain file scan, in bytes, from Spark's file listing."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block that writes it to several sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        # Each job gets its own copy of the caller's job group, scheduler pool and tags.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Column | Any]]
) -> DataFrame:
    """Build a small metadata DataFrame from literals in the JVM, without starting a Python worker."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
