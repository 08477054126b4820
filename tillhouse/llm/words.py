"""Split a batch of texts into hashed words and n-grams without allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    hash_sequences,
    mix64,
    places,
)


class Words(NamedTuple):
    """The words in a batch of texts, delimited by ASCII whitespace."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words and hash them. Start and end byte offsets are relative to the batch."""
    data, offsets = to_byte_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
    return Words(
        _hash_bytes(data, starts, ends),
        starts,
        ends,
        np.diff(np.searchsorted(starts, offsets)),
    )


def ngram_hashes(
    word_hashes: np.ndarray, words_per_text: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 0 to ``max_n`` inclusive.

    Near the start of a text, n-grams are truncated to the available words.
    """
    is_first_word = places(words_per_text) == 0
    ngrams = np.zeros_like(word_hashes)
    yield ngrams
    for _ in range(max_n):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[is_first_word] = 0
        ngrams = mix64(prefix_hashes * GOLDEN_GAMMA + word_hashes)
        yield ngrams


def _hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, reading it in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * places(chunk_counts)
    excess_bits = 8 * np.maximum(chunk_offsets + 8 - np.repeat(ends, chunk_counts), 0)
    chunks = uint64_view[chunk_offsets] << excess_bits.view(np.uint64)
    return hash_sequences(chunks, chunk_counts) + (ends - starts).view(np.uint64)
