import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import DOCS_SCHEMA, create_df, random_text, words_of
from tillhouse.llm.backoff import (
    NgramCounts,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)


def reference_ngram_counts(texts, order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - length : end])
                for length in range(min(order, end) + 1)
            )
    return counts


def log_score(text: str | None, counts: Counter, order: int) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log(score_ngram(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def generate_corpus(start_id: int, n_docs: int, vocabulary: int = 25) -> list[tuple]:
    rng = random.Random(start_id)
    return [
        (n, random_text(n, rng.randint(1, 40), vocabulary))
        for n in range(start_id, start_id + n_docs)
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 1 << 20), (3, 1500), (1, 4000), (5, 4000)]
)
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    rows = [*generate_corpus(0, 80), (80, "nobody else says this"), (81, "w1\tw2\n w3")]
    corpus_counts = reference_ngram_counts((text for _, text in rows), order)
    expected = {
        n: log_score(text, corpus_counts - reference_ngram_counts([text], order), order)
        for n, text in rows
    }
    actual = score_leave_one_out(
        create_df(spark, rows), order, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row.log_score for row in actual} == pytest.approx(expected)


def test_scores_larger_corpus_with_saved_counts(spark, tmp_path):
    train_rows = generate_corpus(0, 30)
    eval_rows = generate_corpus(100, 120, vocabulary=30)
    counts = count_ngrams(create_df(spark, train_rows), block_bytes=1500)
    counts.rows.write.parquet(str(tmp_path / "counts"))
    loaded_counts = NgramCounts(
        spark.read.parquet(str(tmp_path / "counts")), counts.order, counts.partitions
    )
    actual = score_documents(
        create_df(spark, eval_rows), loaded_counts, block_bytes=1500
    ).collect()
    expected = {
        n: log_score(
            text, reference_ngram_counts((text for _, text in train_rows), 3), 3
        )
        for n, text in eval_rows
    }
    assert {row.doc_id: row.log_score for row in actual} == pytest.approx(expected)


def test_score_matches_hand_computed_value(spark):
    counts = count_ngrams(create_df(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")]))
    row = score_documents(create_df(spark, [(9, "a b c a z")]), counts).first()
    expected_score = 3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8)
    assert (row.n_words, row.n_backed_off, row.n_unseen) == (5, 2, 1)
    assert (row.log_score, row.perplexity) == pytest.approx(
        (math.log(expected_score), expected_score ** (-1 / 5))
    )


def test_handles_edge_case_rows_and_column_name_collision(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, random_text(3, 100_000, 50)),
        (4, "w1 w2 new"),
        (4, "w1 w2 new"),
        (None, "w1"),
    ]
    corpus_counts = reference_ngram_counts((text for _, text in rows), 3)
    actual = score_leave_one_out(
        create_df(spark, [(*row, "x") for row in rows], f"{DOCS_SCHEMA}, block string")
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(n for n, _ in rows)
    expected = {
        n: log_score(text, corpus_counts - reference_ngram_counts([text], 3), 3)
        for n, text in rows
    }
    assert all(row.log_score == pytest.approx(expected[row.doc_id]) for row in actual)
    assert {row.doc_id for row in actual if row.perplexity is None} == {1, 2}


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [])
    assert score_leave_one_out(empty_df).collect() == []
    assert score_leave_one_out(create_df(spark, [(1, None)])).first().n_words == 0
    assert score_documents(
        create_df(spark, [(1, "a")]), count_ngrams(empty_df)
    ).first().perplexity == pytest.approx(2.5)
