"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

The automaton scans a text once and follows its output links to match every piece that ends at each position.
Each match relaxes the best score at that position. For a unigram model, the scores are the pieces' log
probabilities. For a BPE model, two pieces may be adjacent only if BPE merging would produce that pair. Exactly
one path satisfies this constraint, and it is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). In both cases, the token ids match those the model expects.

Every path has a token boundary between two adjacent bytes that never occur together in a piece. Texts are
split at these boundaries into segments, mostly words, and each worker keeps an LRU cache of encoded segments.
"""

import math
import os
from array import array
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import from_byte_buffers, to_byte_buffers, lengths_to_offsets
from tillhouse.llm.frames import unwrap_rows, wrap_rows
from tillhouse.llm.workers import map_column

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The two caches total about 80 MB, which each worker retains after the job finishes.
_SEGMENT_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 16
_MAX_CACHED_LENGTH = 64


def resolve_model_path(name: str, model_dir: str | None = None) -> str:
    """Return a model's path in ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(model_dir or os.environ["TOKENIZER_DIR"]) / name)


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Encoding is lossless. Out-of-vocabulary characters fall back to byte tokens, as does U+2581, which
    SentencePiece itself would convert to a space. A null text produces nulls and an empty text produces no
    tokens. Ties between paths are broken in favour of the longer final piece. Rows are encoded independently,
    including duplicates, and empty input returns an empty result. Input columns with the same names as the
    new columns are overwritten; all others pass through.

    Args:
        docs: DataFrame with a ``text`` column.
        model_path: Path to a local model file with byte fallback and no normalisation.
        verify: Also decode the ids and add a ``round_trip`` column indicating whether they reproduce the text.
    """
    model = _read_model(model_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        tokenizer = _get_tokenizer(model)
        ids = tokenizer.encode(texts)
        matches = (
            pc.equal(tokenizer.decode(ids), texts)
            if verify
            else pa.nulls(len(texts), pa.bool_())
        )
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths(), matches], ["token_ids", "n_tokens", "round_trip"]
        )

    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    wrapped_df = wrap_rows(
        docs,
        encoded=map_column(
            docs.sparkSession, F.col("text").cast("string"), encode_batch, schema
        ),
    )
    output_cols = (
        ["token_ids", "n_tokens", "round_trip"] if verify else ["token_ids", "n_tokens"]
    )
    return unwrap_rows(wrapped_df.select("row", "encoded.*"), *output_cols)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting it if present.

    A null list decodes to null and an empty list to an empty string. Control tokens are dropped. Null ids,
    unknown ids and byte tokens that are not valid UTF-8 decode to U+FFFD.
    """
    model = _read_model(model_path)
    ids = F.col("token_ids").cast("array<int>")
    return encoded_df.withColumn(
        "text",
        map_column(
            encoded_df.sparkSession,
            ids,
            lambda batch: _get_tokenizer(model).decode(batch),
            "string",
        ),
    )


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    edge_case_text = "  \N{LATIN SMALL LIGATURE FI}  A\n\N{LINEAR B SYLLABLE B008 A} "
    if processor.decode(processor.encode(edge_case_text)) != edge_case_text:
        raise ValueError(
            f"{path} normalises text or has no byte fallback, so it cannot encode without loss"
        )
    return model


@lru_cache(maxsize=1)
def _get_tokenizer(model: bytes) -> "PieceTokenizer":
    return PieceTokenizer(model)


class PieceTokenizer:
    """Encodes and decodes Arrow columns. The SentencePiece library is used only to load the vocabulary."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for token_id in range(len(vocabulary)):
            piece = vocabulary.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            surface = piece.encode()
            if vocabulary.is_byte(token_id):
                surface = bytes([int(piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = token_id
            elif vocabulary.is_unknown(token_id):
                surface = "\N{REPLACEMENT CHARACTER}".encode()
            elif vocabulary.is_control(token_id):
                surface = b""
            elif not vocabulary.is_unused(token_id):
                self._ids[piece] = token_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = vocabulary.unk_id()
        self._adds_space = vocabulary.normalize("a") != "a"
        self._scores = {
            piece: vocabulary.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._alphabet = frozenset(piece for piece in self._ids if len(piece) == 1)
        # BPE models score pieces by integer rank; unigram models use log probabilities.
        self._is_bpe = all(score.is_integer() for score in self._scores.values())

        self._automaton = ahocorasick.Automaton()
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = (
            True  # Never split before a UTF-8 continuation byte.
        )
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if self._is_bpe else score)
            )
            for byte_pair in pairwise(piece.encode()):
                inseparable[byte_pair] = True
        self._automaton.make_automaton()
        self._separable = ~inseparable.ravel()
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self._encode_stretch)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffers(texts)
        if self._adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_byte_buffers(data, segment_offsets).dictionary_encode()
        encoded_segments = [
            (
                self._remembered(segment)
                if len(segment) <= _MAX_CACHED_LENGTH
                else self._encode_stretch(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids, byte_offsets = to_byte_buffers(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices)
        )
        ids = packed_ids.view(np.int32)
        return pa.ListArray.from_arrays(
            byte_offsets[np.searchsorted(segment_offsets, offsets)] // ids.itemsize,
            ids,
            mask=texts.is_null(),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, offsets = to_byte_buffers(self._surfaces.take(ids))
        raw = from_byte_buffers(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_stretch(self, segment: bytes) -> bytes:
        ids = array("i")
        for in_vocabulary, characters in groupby(
            segment.decode(errors="surrogateescape"), self._alphabet.__contains__
        ):
            run = "".join(characters)
            if in_vocabulary:
                ids.extend(self._best_path(run))
            else:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in run.encode(errors="surrogateescape")
                )
        return ids.tobytes()

    def _best_path(self, text: str) -> list[int]:
        """Return the token ids on the Viterbi path through the matched pieces. Index -1 is the empty prefix."""
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * (len(text) + 1)
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(text):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and may_follow(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        path, end = [], len(text) - 1
        while piece := last_pieces[end]:
            path.append(self._ids[piece])
            end -= len(piece)
        return path[::-1]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether applying BPE merges to the characters of two pieces reproduces exactly those pieces."""
        if not self._is_bpe:
            return True
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
