"""Deduplicate passages across a corpus using a sliding window of sentences.

Each span of consecutive sentences is hashed, and the hashes are aggregated to find the first document that
contains each one. Map-side aggregation means that even a passage found in a third of all documents needs no
special skew handling. Every sentence covered by a later occurrence is then removed. Only hashes and offsets
are shuffled until that final step.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_byte_buffers,
    hash_sequences,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.frames import unwrap_rows, wrap_rows
from tillhouse.llm.words import Words, split_words
from tillhouse.llm.workers import map_texts
from tillhouse.operators.joins import join_lookup

_MAX_ID = 2**63 - 1
_SPANS_SCHEMA = "doc_id long, version long, high long, low long, start int, end int, seen_in_text boolean"

# Sentence terminators, and the closing quotes or brackets that may follow them.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


def remove_repeated_spans(
    docs: DataFrame, sentences: int = 3, min_words: int = 20, enough_words: int = 30
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence of each.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``. Spans start and end at every
    sentence, so a duplicate passage is removed in full. Spans are compared word by word, ignoring whitespace.
    The first occurrence is the earliest one in the document with the lowest id, so duplicates within a
    document are also removed. Trailing whitespace is removed along with each span.

    Null texts, empty texts and texts shorter than a span are unchanged. Long texts are searched in full.
    Null ids sort last. Rows with the same id are not deduplicated against each other, and duplicate rows get
    the same result. Empty input returns an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        sentences: Number of sentences per span.
        min_words: Minimum words per span. Shorter spans are extended with more sentences, so that common
            phrases are preserved.
        enough_words: Word count at which a span ends early, after the sentence that reaches it.

    Returns:
        All input rows with the deduplicated ``text`` and the ``repeated_spans`` and ``removed_chars``
        counts. Input columns with the same names are overwritten.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    text = F.col("text").cast("string")
    wrapped_df = wrap_rows(docs, doc_id=doc_id, version=F.xxhash64(text))
    span_lengths = partial(
        _span_lengths,
        sentences=sentences,
        min_words=min_words,
        enough_words=enough_words,
    )
    find_spans = partial(_find_spans, span_lengths=span_lengths)
    original_text = F.col("row.text").cast("string")
    spans_df = map_texts(
        wrapped_df.select("doc_id", "version", original_text.alias("text")),
        find_spans,
        _SPANS_SCHEMA,
    )
    duplicates_df = (
        spans_df.groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    removal_ranges_df = (
        join_lookup(spans_df, duplicates_df, ["high", "low"])
        .filter((F.col("doc_id") > F.col("first_id")) | F.col("seen_in_text"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    )
    affected_text = F.when(F.col("cuts").isNotNull(), original_text.cast("binary"))
    deduplicated_df = (
        join_lookup(wrapped_df, removal_ranges_df, ["doc_id", "version"], "left")
        .withColumn(
            "rest",
            F.arrow_udf(_remove_byte_ranges, "binary").asNondeterministic()(
                affected_text, "cuts"
            ),
        )
        .withColumn("text", F.coalesce(F.col("rest").cast("string"), original_text))
        .withColumn(
            "repeated_spans", F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long")
        )
        .withColumn(
            "removed_chars",
            F.coalesce(F.length(original_text) - F.length("text"), F.lit(0)).cast(
                "long"
            ),
        )
    )
    return unwrap_rows(deduplicated_df, "text", "repeated_spans", "removed_chars")


def _remove_byte_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the byte ranges in ``cuts`` from each text. Ranges must be sorted and may overlap."""
    starts, ends = (
        cuts.flatten().field(name).to_numpy().tolist() for name in ("start", "end")
    )
    offsets = lengths_to_offsets(cuts.value_lengths().fill_null(0).to_numpy()).tolist()
    cleaned_texts = []
    for text, (lo, hi) in zip(texts.to_pylist(), pairwise(offsets)):
        retained_ranges = zip(
            accumulate([0, *ends[lo:hi]], max), [*starts[lo:hi], None]
        )
        cleaned_texts.append(
            text and b"".join(text[start:end] for start, end in retained_ranges)
        )
    return pa.array(cleaned_texts, pa.binary())


def _sentence_offsets(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the sentence boundaries as word offsets."""
    last_byte = data[words.ends - 1]
    last_byte = np.where(
        np.isin(last_byte, _CLOSING_PUNCTUATION),
        data[np.maximum(words.ends - 2, words.starts)],
        last_byte,
    )
    is_boundary = np.concatenate(([True], np.isin(last_byte, _SENTENCE_TERMINATORS)))
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[lengths_to_offsets(words.per_text)] = True
    return np.flatnonzero(is_boundary)


def _span_lengths(
    sentence_words: np.ndarray, sentences: int, min_words: int, enough_words: int
) -> np.ndarray:
    """Return the sentence count of the span starting at each sentence. Spans may overrun the last sentence."""
    offsets = lengths_to_offsets(sentence_words)
    starts = np.arange(len(sentence_words))
    ends = np.minimum(
        starts + sentences, np.searchsorted(offsets, offsets[:-1] + enough_words)
    )
    return (
        np.maximum(ends, np.searchsorted(offsets, offsets[:-1] + max(min_words, 1)))
        - starts
    )


def _sliding_spans(
    sentence_words: np.ndarray,
    text_bounds: np.ndarray,
    span_lengths: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return all spans sorted by start, as three rows: text index, start sentence and exclusive end sentence."""
    sentence_ids = np.arange(len(sentence_words))
    text_indices = parent_indices(np.diff(text_bounds))
    ends = sentence_ids + span_lengths(sentence_words)
    starts = sentence_ids + 1 - span_lengths(sentence_words[::-1])[::-1]
    forward_mask = ends <= text_bounds[text_indices + 1]
    backward_mask = starts >= text_bounds[text_indices]
    backward_mask[ends[forward_mask] - 1] = False
    spans = np.hstack(
        (
            np.array([text_indices, sentence_ids, ends])[:, forward_mask],
            np.array([text_indices, starts, sentence_ids + 1])[:, backward_mask],
        )
    )
    return spans[:, np.argsort(spans[1], kind="stable")]


def _find_spans(
    docs: pa.RecordBatch, span_lengths: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Return one row per span, with its 128-bit hash and its byte range within the text."""
    data, text_offsets = to_byte_buffers(docs["text"])
    words = split_words(docs["text"])
    offsets = _sentence_offsets(data, words)
    text_bounds = np.searchsorted(offsets, lengths_to_offsets(words.per_text))
    text_indices, starts, ends = _sliding_spans(
        np.diff(offsets), text_bounds, span_lengths
    )

    sentence_ids = concat_ranges(starts, ends - starts)
    high, low = (
        hash_sequences(
            hash_sequences(words.hashes, np.diff(offsets), seed)[sentence_ids],
            ends - starts,
            seed,
        )
        for seed in (1, 2)
    )
    hash_order = np.argsort(high, kind="stable")
    seen_in_text = np.ones(len(text_indices), bool)
    seen_in_text[
        hash_order[run_offsets(high[hash_order], text_indices[hash_order])[:-1]]
    ] = False

    sentence_starts = np.append(words.starts, len(data))[offsets]
    byte_ends = np.minimum(sentence_starts[ends], text_offsets[text_indices + 1])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(text_indices),
            "version": docs["version"].take(text_indices),
            "high": high.view(np.int64),
            "low": low.view(np.int64),
            "start": (sentence_starts[starts] - text_offsets[text_indices]).astype(
                np.int32
            ),
            "end": (byte_ends - text_offsets[text_indices]).astype(np.int32),
            "seen_in_text": seen_in_text,
        }
    )
