import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import DOCS_SCHEMA, create_df, random_text
from tillhouse.llm.queries import TOKENIZER_MODEL
from tillhouse.llm.tokenizer import PieceTokenizer, decode, encode, resolve_model_path

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
EDGE_CASE_TEXTS = st.one_of(
    st.text(st.characters(codec="utf-8")), st.text("ab the.-=\n\té世", max_size=60)
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_model_path(TOKENIZER_MODEL)


@pytest.fixture(scope="module")
def tokenizer(model_path) -> PieceTokenizer:
    return PieceTokenizer(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic SentencePiece model protobuf with byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", SPACE_MARK), score, normal_type)
        for text, score in scores.items()
    ]
    byte_fallback = b"\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, byte_fallback)
        + encode_field(3, keep_whitespace)
    )


def test_sample_document_token_ids_match_sentencepiece(
    tokenizer, library, sample_archive
):
    texts = (
        pq.read_table(f"{sample_archive}/documents.parquet")["text"]
        .combine_chunks()
        .drop_null()
    )
    assert tokenizer.encode(texts).to_pylist() == library.encode(texts.to_pylist())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(
    tokenizer, library, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert tokenizer.decode(ids).to_pylist() == texts
    assert all(
        actual == library.encode(text)
        for actual, text in zip(ids.to_pylist(), texts)
        if SPACE_MARK not in text
    )


def test_unigram_model_prefers_most_likely_segmentation_over_longest_match():
    model = build_unigram_model(
        {
            " ": -1.1,
            "a": -3.2,
            "b": -3.3,
            "c": -3.7,
            " a": -1.3,
            "bc": -1.4,
            " ab": -1.9,
            "ca": -2.6,
        }
    )
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["abc", "ab cabca", "bxa  b"]
    ids = PieceTokenizer(model).encode(pa.array(texts)).to_pylist()
    assert ids == reference.encode(texts)
    assert reference.id_to_piece(ids[0]) == [f"{SPACE_MARK}a", "bc"]


def test_edge_case_rows_round_trip_through_spark(spark, model_path):
    texts = [
        None,
        "",
        " ",
        f"a{SPACE_MARK}b",
        "<s></s><unk>",
        "\x00\U0001f9ea",
        random_text(1, 150_000),
        "ab" * 20_000,
    ]
    rows = [
        *((doc_id, text, "mine") for doc_id, text in enumerate(texts)),
        *[(None, "twice", "mine")] * 2,
    ]
    encoded_df = encode(
        create_df(spark, rows, f"{DOCS_SCHEMA}, encoded string"),
        model_path,
        verify=True,
    )
    actual = decode(encoded_df.drop("text"), model_path).collect()
    assert Counter((row.doc_id, row.text, row.encoded) for row in actual) == Counter(
        rows
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in actual
        if row.text is not None
    )
    assert {row.doc_id: row.n_tokens for row in actual if not row.text} == {
        0: None,
        1: 0,
    }


def test_decode_skips_control_tokens_and_replaces_invalid_ids(tokenizer, library):
    word_id = library.piece_to_id(f"{SPACE_MARK}word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = pa.array(
        [[1, word_id, 2], [word_id, None, -1, 10**6, lead_byte_id], [], None],
        pa.list_(pa.int32()),
    )
    assert tokenizer.decode(ids).to_pylist() == [
        "word",
        "word" + 4 * "\N{REPLACEMENT CHARACTER}",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert decode(encode(create_df(spark, []), model_path), model_path).collect() == []
