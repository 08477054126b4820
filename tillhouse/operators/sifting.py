"""Reduce shuffle volume by prefiltering rows with Bloom filters and row fingerprints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

FINGERPRINT = ("_print_0", "_print_1")

# Maximum Bloom filter size in 64-bit words. The false positive rate is a few percent at five million
# keys and approaches 100% at fifty million.
_SIEVE_WORDS = 1 << 19
_BIT_SHIFTS = (40, 46, 52, 58)


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, without shuffling ``rows``.

    An exact join must follow to remove false positives. Key types must match on both sides.
    """
    return split_by_hashes(rows, keys_df.select(F.xxhash64(*key)), key)[0]


def split_by_hashes(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of ``xxhash64`` key hashes."""
    word_index, mask = _bloom_word_and_mask(F.col("_hash"))
    bloom_filter = (
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*key))
    # Use a left join: the optimizer would push a later semi join, and its shuffle, below an inner join.
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def fingerprint(schema: StructType) -> list[Column]:
    """Return a 128-bit row hash over all fields in ``schema``, as two columns. Nulls compare equal."""
    nested_cols = {
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_args = ", ".join(
        f"isnull(`{name}`), {f'to_json(`{name}`)' if name in nested_cols else f'`{name}`'}"
        for name in schema.names
    )
    return [
        F.expr(f"xxhash64({salt}, {hash_args})").alias(name)
        for salt, name in enumerate(FINGERPRINT)
    ]


def find_new_fingerprints(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the fingerprints of rows not present in ``existing``. Only fingerprints are shuffled."""
    hashes = fingerprint(rows.schema)
    # Avoid an anti join: it would be pushed below the hash projection and shuffle full rows.
    joined = rows.select(*hashes).join(
        existing.select(*hashes, F.lit(True).alias("_known")), list(FINGERPRINT), "left"
    )
    return joined.filter(F.isnull("_known")).drop("_known")


def filter_by_fingerprints(rows: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Keep rows whose fingerprint is in ``fingerprints``, which is scanned twice."""
    candidates = bloom_prefilter(
        rows.select("*", *fingerprint(rows.schema)), fingerprints, *FINGERPRINT
    )
    return candidates.join(fingerprints, list(FINGERPRINT), "left_semi").drop(
        *FINGERPRINT
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return key_hash.bitwiseAND(_SIEVE_WORDS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
