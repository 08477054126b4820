import random
from collections import Counter

import pytest

from tests.llm.corpus import DOCS_SCHEMA, create_df, random_text
from tillhouse.llm.span_dedup import remove_repeated_spans


def random_sentences(*seeds: int, words: int = 8) -> str:
    return " ".join(f"{random_text(seed, words)}." for seed in seeds)


def run_remove_repeated_spans(spark, rows, **options) -> dict:
    return {
        row.doc_id: row.text
        for row in remove_repeated_spans(create_df(spark, rows), **options).collect()
    }


def reference_remove_repeated_spans(
    docs: dict[int, list[str]], span_length: int
) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, sentences in sorted(docs.items()):
        duplicate_indices = set()
        for start in range(len(sentences) - span_length + 1):
            span = tuple(
                sentence.strip() for sentence in sentences[start : start + span_length]
            )
            if span in seen:
                duplicate_indices.update(range(start, start + span_length))
            seen.add(span)
        deduplicated[doc_id] = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
    return deduplicated


@pytest.mark.parametrize("span", [2, 3])
def test_matches_brute_force_reference(spark, span):
    rng = random.Random(span)
    sentence_pool = [
        f"é{random_text(seed, 1 + seed % 4)}{rng.choice(['.', '!', '?', '.)'])}"
        for seed in range(12)
    ]
    docs = {
        doc_id: [
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(rng.randint(0, 14))
        ]
        for doc_id in rng.sample(range(1000), 150)
    }
    rows = [(doc_id, "".join(sentences)) for doc_id, sentences in docs.items()]
    assert run_remove_repeated_spans(
        spark, rows, sentences=span, min_words=0, enough_words=100
    ) == reference_remove_repeated_spans(docs, span)


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = random_sentences(*range(10, 17))
    rows = [
        (n, f"{random_sentences(100 + n)}\n{passage}\n{random_sentences(500 + n)}")
        for n in range(300)
    ]
    expected = {
        n: f"{random_sentences(100 + n)}\n{random_sentences(500 + n)}"
        for n in range(1, 300)
    }
    assert run_remove_repeated_spans(spark, rows) == {0: rows[0][1], **expected}


def test_keeps_short_phrases_and_two_sentence_overlaps(spark):
    rows = [
        (n, f"Yes. No. Thanks. {random_sentences(n, 20, 21, 30 + n)}") for n in range(3)
    ]
    assert run_remove_repeated_spans(spark, rows) == dict(rows)


def test_single_long_sentence_counts_as_span(spark):
    rows = [
        (
            n,
            f"{random_sentences(n)} {random_sentences(9, words=55)} {random_sentences(20 + n)}",
        )
        for n in (1, 2)
    ]
    assert run_remove_repeated_spans(spark, rows) == {
        1: rows[0][1],
        2: random_sentences(2, 22),
    }


def test_removes_duplicate_span_at_end_of_long_document(spark):
    long_text = random_sentences(*range(100, 30_000))
    assert run_remove_repeated_spans(
        spark, [(1, f"{long_text} {random_sentences(100, 101, 102)}")]
    ) == {1: f"{long_text} "}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_sentences(1, 2, 3)
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, text, "c"),
        (3, text, "c"),
        (4, text, "d"),
        (None, text, "e"),
    ]
    actual = remove_repeated_spans(
        create_df(spark, rows, f"{DOCS_SCHEMA}, cuts string")
    ).collect()
    assert Counter(map(tuple, actual)) == {
        (1, None, "a", 0, 0): 1,
        (2, "", "b", 0, 0): 1,
        (3, text, "c", 0, 0): 2,
        (4, "", "d", 1, len(text)): 1,
        (None, "", "e", 1, len(text)): 1,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert run_remove_repeated_spans(spark, rows) == dict(rows)
