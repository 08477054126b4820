"""Range-partition documents into shards of equal byte size using histogram sort.

See Kalé and Krishnan, "A comparison based parallel sorting algorithm" (1993). Each pass computes the exact
byte count below each probe (candidate splitter) over all partitions of a narrow projection of the sort keys.
If no probe is close enough to a target boundary, the next pass subdivides the range that contains it. The
documents themselves are shuffled only once.

Each shard is split into enough partitions to use ``spark.sql.shuffle.partitions`` tasks, so no task has to
hold a whole shard. The number of probes and the histogram size are bounded by the partition count.
"""

import math
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_byte_buffers
from tillhouse.llm.frames import get_shuffle_partitions, unwrap_rows, wrap_rows
from tillhouse.llm.workers import ship_package
from tillhouse.runtime import staged

_POSITION_BYTES = 16
_PROBES_PER_BOUNDARY = 16


class _Boundary(NamedTuple):
    """A position in the sort order, with the cumulative byte and row counts below it."""

    position: int
    bytes_below: int
    rows_below: int


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    row_overhead: int = 16,
    tolerance: float = 0.002,
) -> DataFrame:
    """Sort documents by key and split them into shards of approximately equal byte size.

    Rows that share a key, even a heavily skewed one, are ordered by a hash of id and text and may be split
    across shards. Only rows with the same key, id and text are guaranteed to stay together. Null keys sort
    last. A null or empty text counts as ``row_overhead`` bytes. Texts are never split, so a text larger than
    a shard leaves other shards empty. Empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        shards: Number of output shards.
        key: Integer sort key. Defaults to ``doc_id``. Pass a hash to randomise the document order.
        row_overhead: Bytes counted per row in addition to its UTF-8 text.
        tolerance: Maximum deviation of a boundary from its target, as a fraction of one shard. If no
            document boundary is within tolerance, the nearest one is used.

    Returns:
        All input rows with ``size``, ``shard`` and ``slot`` (the row's index within its shard). Both indices
        are zero-based. Input columns with the same names are overwritten. Each partition holds consecutive
        slots of a single shard in order, ready for ``write.partitionBy("shard")``.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(docs.sparkSession)
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    wrapped_df = wrap_rows(
        docs,
        position=_sort_position(F.col("doc_id") if key is None else key),
        size=row_size,
    )
    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / shards)
    part_ids = np.arange(shards * parts_per_shard)
    with staged(wrapped_df.drop("row")) as positions_df:
        splitters = _find_splitters(positions_df, len(part_ids), tolerance)

    probes = [splitter.position for splitter in splitters]
    rows_below = np.array([0, *(splitter.rows_below for splitter in splitters)])
    slot_offsets = rows_below - rows_below[part_ids - part_ids % parts_per_shard]
    row_index = F.row_number().over(Window.partitionBy("part").orderBy("position")) - 1
    sharded_df = (
        wrapped_df.withColumns(
            {
                "part": _lookup_by_range(probes, part_ids).cast("int"),
                "slot": _lookup_by_range(probes, slot_offsets),
            }
        )
        .repartitionById(len(part_ids), "part")
        .withColumns(
            {
                "shard": F.floor(F.col("part") / parts_per_shard).cast("int"),
                "slot": F.col("slot") + row_index,
            }
        )
    )
    return unwrap_rows(sharded_df, "size", "shard", "slot")


def _sort_position(key: Column) -> Column:
    """Build a 16-byte sort key that orders by ``key`` and breaks ties with a row hash."""
    unsigned_key = F.coalesce(key.cast("long"), F.lit(2**63 - 1)).bitwiseXOR(
        F.lit(-(2**63))
    )
    tie_breaker = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return F.unhex(
        F.concat(
            *(F.lpad(F.hex(half), 16, "0") for half in (unsigned_key, tie_breaker))
        )
    )


def _lookup_by_range(probes: list[int], values: np.ndarray) -> Column:
    """Return ``values[n]`` for each row, where n is the number of sorted probes at or below its position."""
    dtype = f"S{_POSITION_BYTES}"
    bounds = np.array([probe.to_bytes(_POSITION_BYTES) for probe in probes], dtype)

    @F.arrow_udf("long")
    def look_up(positions: pa.Array) -> pa.Array:
        return pa.array(
            values[
                np.searchsorted(
                    bounds, to_byte_buffers(positions)[0].view(dtype), "right"
                )
            ]
        )

    return look_up("position")


def _histogram(
    positions_df: DataFrame, probes: list[int]
) -> list[tuple[_Boundary, _Boundary]]:
    """Return the non-empty ranges between probes in order, each narrowed to its first and last row."""
    buckets_df = positions_df.groupBy(
        _lookup_by_range(probes, np.arange(len(probes) + 1)).alias("cell")
    ).agg(F.min("position"), F.max("position"), F.sum("size"), F.count("*"))
    ranges, end = [], _Boundary(0, 0, 0)
    for _, min_position, max_position, num_bytes, num_rows in sorted(
        buckets_df.collect()
    ):
        start = end._replace(position=int.from_bytes(min_position))
        end = _Boundary(
            int.from_bytes(max_position) + 1,
            start.bytes_below + num_bytes,
            start.rows_below + num_rows,
        )
        ranges.append((start, end))
    return ranges


def _find_splitters(
    positions_df: DataFrame, num_partitions: int, tolerance: float
) -> list[_Boundary]:
    """Find the sorted partition boundaries by iteratively refining the histogram."""
    splitters: dict[int, _Boundary] = {}
    probes: set[int] = set()
    while len(splitters) < num_partitions - 1:
        ranges = _histogram(positions_df, sorted(probes))
        if not ranges:
            return [_Boundary(0, 0, 0)] * (num_partitions - 1)
        partition_bytes = ranges[-1][1].bytes_below / num_partitions
        ranges_to_refine: Counter[tuple[int, int]] = Counter()
        for part_id in set(range(1, num_partitions)) - splitters.keys():
            target = part_id * partition_bytes
            start, end = ranges[
                bisect_right(ranges, target, key=lambda bounds: bounds[0].bytes_below)
                - 1
            ]
            nearest = (
                start if target - start.bytes_below <= end.bytes_below - target else end
            )
            if (
                abs(nearest.bytes_below - target) <= tolerance * partition_bytes
                or end.position - start.position == 1
            ):
                splitters[part_id] = nearest
            else:
                ranges_to_refine[start.position, end.position] += _PROBES_PER_BOUNDARY
        probes = {
            low + (high - low) * step // num_steps
            for (low, high), num_steps in ranges_to_refine.items()
            for step in range(num_steps + 1)
        }
    return sorted(splitters.values())
