"""Score documents with a stupid-backoff language model by joining against n-gram count tables.

See Brants et al., "Large language models in machine translation" (2007). A word's score is the relative
frequency of its longest observed n-gram, multiplied by a penalty for each longer, unseen one. The steps are:

1. Explode each block of documents into n-grams and pre-aggregate their counts within the block.
2. Partition the counts by n-gram hash. Together they form one count table per n-gram length.
3. Join the exploded n-grams to the matching partition of the count tables.
4. Shuffle the counts back to their blocks and sum the log scores per document.

Nothing is broadcast or collected. Each distinct n-gram is shuffled once per block, so frequent n-grams do not
become hot keys. One Spark row per n-gram would shuffle over ten times the stored corpus size, so each row packs
all n-grams for one (block, partition) pair. An n-gram is identified by its partition plus 42 more hash bits;
at any corpus size, fewer than one in a million n-grams collide.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    parent_indices,
    encode_varints,
    places,
    run_offsets,
    segment_sums,
    decode_varints,
)
from tillhouse.llm.frames import select_id_and_text, get_shuffle_partitions
from tillhouse.llm.words import ngram_hashes, split_words
from tillhouse.llm.workers import ship_package, iter_slices

BLOCK_BYTES = 12 << 20

_KEY_BITS = 42
_MIN_BLOCK_BYTES = 1 << 18
_COUNTS_SCHEMA = "partition int, block int, keys binary, counts binary"
_MATCHES_SCHEMA = "partition int, block int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, perplexity double, n_backed_off long, n_unseen long"


@dataclass(frozen=True)
class NgramCounts:
    """N-gram count tables for a corpus. To reuse them, save ``rows`` as Parquet with ``order`` and ``partitions``."""

    rows: DataFrame
    order: int
    partitions: int


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count the n-grams of up to ``order`` words in a corpus, without truncating documents.

    Args:
        corpus: DataFrame with ``doc_id`` and ``text`` columns. Words are split on ASCII whitespace, and
            n-grams never cross document boundaries.
        order: Maximum n-gram length.
        block_bytes: Approximate bytes of text per task. A task needs about fifteen times this much memory.
    """
    blocks, num_blocks = _group_into_blocks(corpus, block_bytes)
    return NgramCounts(_explode_ngrams(blocks, order, num_blocks), order, num_blocks)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every word of every document against the n-gram counts of a reference corpus.

    The first words of a document use the shorter n-grams available, without a penalty. An out-of-vocabulary
    word scores ``penalty`` divided by the corpus word count, or by 1 if the corpus is empty. Null or blank
    text gets a ``log_score`` of 0 and a null ``perplexity``. Rows are scored independently, regardless of
    length and even if their ids are null or duplicated. Other columns are ignored, and empty input returns
    an empty result.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``log_score`` (sum of the natural logs of the word
        scores), ``perplexity``, ``n_backed_off`` (penalised words) and ``n_unseen`` (out-of-vocabulary words).
    """
    blocks, num_blocks = _group_into_blocks(docs, block_bytes)
    ngrams_df = _explode_ngrams(blocks, counts.order, counts.partitions)
    return _join_and_score(
        blocks, num_blocks, ngrams_df, counts, penalty, leave_own_out=False
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row as in :func:`score_documents`, using the n-gram counts of all other rows.

    If its own counts were included, a document would match all its n-grams and never back off. Duplicate
    texts and rows still contribute to each other's counts, so they get unusually low perplexities.
    """
    blocks, num_blocks = _group_into_blocks(docs, block_bytes)
    counts = NgramCounts(_explode_ngrams(blocks, order, num_blocks), order, num_blocks)
    return _join_and_score(
        blocks, num_blocks, counts.rows, counts, penalty, leave_own_out=True
    )


def _group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column, assigning groups to tasks round-robin. Hashing so few keys would cause skew."""
    num_tasks = min(num_groups, 4 * get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_tasks, group_col).groupBy(group_col)


def _group_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Group documents into blocks by content hash. Return the grouped data and the number of blocks."""
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    ship_package(spark)
    total_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8)
        ).first()[0]
        or 1
    )
    min_blocks = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), min_blocks)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
    return (
        _group_round_robin(docs.withColumn("block", block_id), "block", num_blocks),
        num_blocks,
    )


def _explode_ngrams(blocks: GroupedData, order: int, num_partitions: int) -> DataFrame:
    if order < 1:
        raise ValueError("The order must be at least 1")
    return blocks.applyInArrow(
        lambda block: _count_block(block, order, num_partitions), _COUNTS_SCHEMA
    )


def _join_and_score(
    blocks: GroupedData,
    num_blocks: int,
    ngrams_df: DataFrame,
    counts: NgramCounts,
    penalty: float,
    leave_own_out: bool,
) -> DataFrame:
    order = counts.order
    num_partitions = counts.partitions
    counts_df = counts.rows.withColumn("task", F.col("partition"))
    probe_df = ngrams_df.withColumn("task", F.col("partition"))
    # If the input is larger than the reference corpus, salt the join key and replicate the counts for each salt.
    if (num_salts := math.ceil(num_blocks / num_partitions)) > 1:
        first_task = F.col("partition") * num_salts
        counts_df = counts_df.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + num_salts - 1))
        )
        probe_df = probe_df.withColumn("task", first_task + F.col("block") % num_salts)
    matches_df = (
        _group_round_robin(probe_df, "task", num_partitions * num_salts)
        .cogroup(_group_round_robin(counts_df, "task", num_partitions * num_salts))
        .applyInArrow(_join_partition, _MATCHES_SCHEMA)
    )
    return blocks.cogroup(
        _group_round_robin(matches_df, "block", num_blocks)
    ).applyInArrow(
        lambda block, matches: _score_block(
            block, matches, order, num_partitions, penalty, leave_own_out
        ),
        _SCORES_SCHEMA,
    )


def _hash_block_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in a block and the word count of each document."""
    texts = block["text"].combine_chunks()
    batches = (
        (words.hashes, words.per_text)
        for words in (split_words(texts[rows]) for rows in iter_slices(texts))
    )
    hashes, doc_lengths = zip(*batches)
    return np.concatenate(hashes), np.concatenate(doc_lengths)


def _ngram_keys(
    hashes: np.ndarray, doc_lengths: np.ndarray, order: int, num_partitions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield a mask of the words that end an n-gram, and the n-gram keys.

    A key's high bits are its partition id. The zero-length n-gram ends at every word, so its count is the
    corpus word count.
    """
    context_lengths = np.minimum(places(doc_lengths), order).astype(np.int16)
    for length, ngrams in enumerate(ngram_hashes(hashes, doc_lengths, order)):
        has_ngram = context_lengths >= length - 1
        keys_per_length = num_partitions << _KEY_BITS
        yield has_ngram, (ngrams[has_ngram] % np.uint64(keys_per_length)).view(
            np.int64
        ) + length * keys_per_length


def _count_block(block: pa.Table, order: int, num_partitions: int) -> pa.Table:
    """Count the occurrences of each n-gram in a block and pack the results into one row per partition."""
    tables = []
    for _, keys in _ngram_keys(*_hash_block_words(block), order, num_partitions):
        keys, counts = np.unique(keys, return_counts=True)
        offsets = run_offsets(keys >> _KEY_BITS)
        partition_starts = offsets[:-1]
        # Delta-encode the sorted keys, since the deltas need far fewer bytes.
        deltas = np.diff(keys, prepend=0)
        deltas[partition_starts] = keys[partition_starts] & (1 << _KEY_BITS) - 1
        columns = {
            "partition": (keys[partition_starts] >> _KEY_BITS).astype(np.int32),
            "block": pa.repeat(block["block"][0], len(partition_starts)),
            "keys": encode_varints(deltas, offsets),
            "counts": encode_varints(counts, offsets),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _unpack_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = decode_varints(table["keys"].combine_chunks())
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _join_partition(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Aggregate one count table partition and look up the count of each n-gram in ``wanted``, defaulting to 0."""
    keys = _unpack_keys(table)[0]
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    key_offsets = run_offsets(keys)
    totals = np.append(
        segment_sums(
            decode_varints(table["counts"].combine_chunks())[0][sort_indices],
            key_offsets,
        ),
        0,
    )
    keys = np.append(keys[key_offsets[:-1]], 1 << _KEY_BITS)
    probe_keys, probe_offsets = _unpack_keys(wanted)
    positions = np.searchsorted(keys, probe_keys)
    counts = encode_varints(
        np.where(keys[positions] == probe_keys, totals[positions], 0), probe_offsets
    )
    return pa.table(
        {"partition": wanted["partition"], "block": wanted["block"], "counts": counts}
    )


def _lookup_counts_by_position(
    keys: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray, leave_own_out: bool
) -> np.ndarray:
    """Map ``totals``, one per distinct key in sorted order, back to each position in ``keys``."""
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    totals = np.repeat(totals, np.diff(run_offsets(keys)))
    if leave_own_out:
        in_doc_counts = np.diff(run_offsets(keys, doc_indices[sort_indices]))
        totals -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(totals)
    counts[sort_indices] = totals
    return counts


def _score_block(
    block: pa.Table,
    matches: pa.Table,
    order: int,
    num_partitions: int,
    penalty: float,
    leave_own_out: bool,
) -> pa.Table:
    hashes, doc_lengths = _hash_block_words(block)
    doc_indices = parent_indices(doc_lengths).astype(np.int32)
    matches = matches.sort_by("partition")
    scores = np.zeros(len(hashes))
    context_counts = np.zeros(len(hashes), np.int64)
    is_backed_off = np.zeros(len(hashes), bool)
    is_oov = np.zeros(len(hashes), bool)
    for length, (has_ngram, keys) in enumerate(
        _ngram_keys(hashes, doc_lengths, order, num_partitions)
    ):
        encoded_counts = matches["counts"].filter(
            matches["partition"].to_numpy() // num_partitions == length
        )
        totals = decode_varints(encoded_counts.combine_chunks())[0]
        counts = np.zeros(len(hashes), np.int64)
        counts[has_ngram] = _lookup_counts_by_position(
            keys, doc_indices[has_ngram], totals, leave_own_out
        )
        if length == 0:
            scores = 1 / np.maximum(counts, 1)
            context_counts = counts
            continue
        is_seen = (counts > 0) & ~is_backed_off
        np.divide(counts, np.maximum(context_counts, counts), out=scores, where=is_seen)
        scores[has_ngram & ~is_seen] *= penalty
        is_backed_off |= has_ngram & ~is_seen
        if length == 1:
            is_oov = ~is_seen
        context_counts = np.roll(counts, 1)
    log_scores = np.bincount(doc_indices, np.log(scores), len(block)).astype(float)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": doc_lengths,
            "log_score": log_scores,
            "perplexity": pa.array(
                np.exp(-log_scores / np.maximum(doc_lengths, 1)), mask=doc_lengths == 0
            ),
            "n_backed_off": np.bincount(
                doc_indices[is_backed_off], minlength=len(block)
            ),
            "n_unseen": np.bincount(doc_indices[is_oov], minlength=len(block)),
        }
    )
