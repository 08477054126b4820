"""Run this package's NumPy code on Spark's Python workers in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.llm.arrays import run_offsets
from tillhouse.runtime import apply_job_settings, scratch_folder

# Spark's default Arrow batches hold up to 64 MB of text, with several copies outside the executor heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_PACKAGE_ARCHIVE = "tillhouse-workers.zip"
_SLICE_LENGTH = 1 << 19
_STRIPE_LENGTH = 1 << 14


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(tillhouse.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if not package_dir.is_dir() or any(
        file.endswith(_PACKAGE_ARCHIVE) for file in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file = scratch_folder(spark, "code") / _PACKAGE_ARCHIVE
    file.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(file.path)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package and reduce the Arrow batch size, unless the session already configures one."""
    apply_job_settings(spark, BATCH_SETTINGS)
    ship_package(spark)


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Release unused Arrow memory left by earlier tasks on a reused worker, then return ``batches``."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return batches


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list column into row slices that fit in the CPU cache. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // _SLICE_LENGTH
    )
    return (
        slice(start, end) for start, end in pairwise(run_offsets(slice_ids).tolist())
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to row slices bounded by total ``text`` length. It may return any number of rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_release(batches):
            yield from (
                func(batch[row_slice]) for row_slice in iter_slices(batch["text"])
            )

    _prepare_workers(docs.sparkSession)
    return docs.mapInArrow(map_batches, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to a text or list column as a scalar Arrow UDF. Other columns never leave the JVM."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            yield from (func(batch[row_slice]) for row_slice in iter_slices(batch))

    _prepare_workers(spark)
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and run it twice.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(column)


def aggregate_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the fixed-length count vectors that ``count_batch`` returns for each batch of rows.

    Each task sums its own batches. The partial sums are then split into stripes, shuffled and merged by
    offset, so the driver collects only one count vector regardless of the number of tasks.
    """

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if stripes:
            compressed = [
                pa.compress(stripe, "zstd", asbytes=True) for stripe in stripes.values()
            ]
            yield pa.record_batch({"start": list(stripes), "stripe": compressed})

    def deserialize_stripe(start: int, stripe: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(stripe, 8 * min(_STRIPE_LENGTH, length - start), "zstd")
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(count_batch, _iter_with_memory_release(batches)), np.zeros(length)
        )
        yield from serialize_stripes(
            {
                i: counts[i : i + _STRIPE_LENGTH]
                for i in range(0, length, _STRIPE_LENGTH)
            }
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                stripes[row["start"]] = stripes.get(
                    row["start"], 0
                ) + deserialize_stripe(**row)
        yield from serialize_stripes(stripes)

    _prepare_workers(df.sparkSession)
    schema = "start long, stripe binary"
    merged_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(merge_stripes, schema)
    )
    total_counts = np.zeros(length)
    for start, stripe in merged_df.collect():
        total_counts[start : start + _STRIPE_LENGTH] = deserialize_stripe(start, stripe)
    return total_counts
