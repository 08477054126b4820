"""Represent documents as sets of hashed word shingles, sorted in a global rarest-first order.

Prefix filtering is exact under any ordering, but selective when shingles are ordered by frequency. Exact
shingle counts would require shuffling several times the corpus size, so the order is estimated from two
fixed-size tables of hashed counters built over all documents. One detects shingles from passages shared by
many documents. The other ranks the rest by word frequency, a proxy for how likely they are to recur by chance.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.words import Words, ngram_hashes, split_words
from tillhouse.llm.workers import aggregate_counts, iter_slices

_COUNTER_BITS = 20
_REPEAT_BITS = 4
_FREQUENCY_BITS = 6
# A count this many standard deviations above the median indicates a repeated shingle.
_NOISE_DEVIATIONS = 3


class Sets(NamedTuple):
    """Sorted sets of 64-bit values, concatenated into one flat array."""

    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray, lengths: np.ndarray | None = None) -> "Sets":
        """Select sets by index, optionally truncating them to the given prefix lengths."""
        lengths = self.sizes[indices] if lengths is None else lengths
        return Sets(
            self.values[
                concat_ranges(lengths_to_offsets(self.sizes)[indices], lengths)
            ],
            lengths,
        )


class Shingler(NamedTuple):
    """Converts texts to shingle sets. Its two lookup tables use 2 MB regardless of corpus size."""

    width: int
    repeats: np.ndarray
    commonness: np.ndarray

    @classmethod
    def for_corpus(cls, docs: DataFrame, width: int) -> "Shingler":
        """Fit the ordering of ``width``-word shingles on the ``text`` column of all documents."""
        num_counters = 1 << _COUNTER_BITS

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros((2, num_counters), np.int32)
            for row_slice in iter_slices(batch["text"]):
                words, _, shingles = _hash_shingles(batch["text"][row_slice], width)
                np.add.at(counts[0], _counter_index(shingles), np.int32(1))
                np.add.at(counts[1], _counter_index(words.hashes), np.int32(1))
            return counts.ravel()

        shingle_counts, word_counts = aggregate_counts(
            docs.select("text"), count_batch, 2 * num_counters
        ).reshape(2, -1)
        p16, median = np.percentile(shingle_counts, [16, 50])
        excess = (shingle_counts - median) / (_NOISE_DEVIATIONS * max(median - p16, 1))
        repeat_scores = np.ceil(np.log2(np.maximum(excess, 1))).clip(
            max=(1 << _REPEAT_BITS) - 1
        )
        frequency_scores = (
            np.log1p(word_counts)
            / np.log(word_counts.max() + 2)
            * (1 << _FREQUENCY_BITS)
        )
        return cls(
            width, repeat_scores.astype(np.uint8), frequency_scores.astype(np.uint8)
        )

    def sets(self, texts: pa.Array) -> Sets:
        """Return the sorted, distinct shingles of each text, with their rank encoded in the high bits."""
        words, last_word_indices, shingles = _hash_shingles(texts, self.width)
        text_indices = parent_indices(words.per_text)[last_word_indices]
        lengths = np.minimum(words.per_text[text_indices], self.width)
        prefix_sums = lengths_to_offsets(self.commonness[_counter_index(words.hashes)])
        ranks = (
            prefix_sums[last_word_indices + 1]
            - prefix_sums[last_word_indices + 1 - lengths]
        ) // lengths
        ranks |= (
            self.repeats[_counter_index(shingles)].astype(np.int64) << _FREQUENCY_BITS
        )
        rank_bits = _REPEAT_BITS + _FREQUENCY_BITS
        values = ranks.view(np.uint64) << (64 - rank_bits) | shingles >> rank_bits
        for start, end in pairwise(run_offsets(text_indices).tolist()):
            values[start:end].sort()
        distinct_indices = run_offsets(values, text_indices)[:-1]
        return Sets(
            values[distinct_indices],
            np.bincount(text_indices[distinct_indices], minlength=len(texts)),
        )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (1 << _COUNTER_BITS) - 1


def _hash_shingles(texts: pa.Array, width: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased words, the index of each shingle's last word, and the shingle hashes."""
    words = split_words(pc.ascii_lower(texts))
    *_, hashes = ngram_hashes(words.hashes, words.per_text, width)
    skipped = np.clip(words.per_text - 1, 0, width - 1)
    last_word_indices = concat_ranges(
        lengths_to_offsets(words.per_text)[:-1] + skipped, words.per_text - skipped
    )
    return words, last_word_indices, hashes[last_word_indices]
