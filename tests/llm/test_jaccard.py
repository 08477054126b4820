import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_random_words,
    create_df,
    reference_connected_components,
    random_text,
    words_of,
)
from tillhouse.llm.jaccard import drop_near_duplicates, near_duplicate_groups

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = words_of((text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and len(shingles[left] & shingles[right])
        >= min_similarity * len(shingles[left] | shingles[right])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles)


def numbered(texts: list[str]) -> list[tuple]:
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


def run_near_duplicate_groups(spark, rows, *args, **options) -> list[tuple]:
    result_df = near_duplicate_groups(create_df(spark, rows), *args, **options)
    return sorted(
        map(tuple, result_df.select("doc_id", "n_shingles", "component_id").collect())
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_docs"), [(3, 0.9, 512), (5, 0.8, 4), (1, 0.5, 16)]
)
def test_groups_match_brute_force(spark, width, threshold, block_docs):
    rng = random.Random(width)
    shared_prefix = random_text(0, 60)
    texts = [
        random_text(seed, rng.randint(1, 12), vocabulary=4 if width > 1 else 40)
        for seed in range(100)
    ]
    texts += [
        f"{shared_prefix} {random_text(seed, rng.randint(1, 14))}"
        for seed in range(100, 160)
    ]
    for seed in range(200, 230):
        original = random_text(seed, rng.randint(20, 200))
        texts += [
            original,
            original.upper(),
            *(replace_random_words(original, rng.random(), n) for n in (1, 1, 2, 3, 5)),
        ]
    rows = numbered(texts)
    assert run_near_duplicate_groups(
        spark, rows, width, threshold, block_docs
    ) == brute_force_near_duplicates(rows, width, threshold)


def test_many_chained_near_duplicates_match_brute_force(spark):
    rng = random.Random(0)
    texts = [random_text(0, 120)]
    for seed in range(250):
        texts.append(
            replace_random_words(rng.choice(texts), seed, rng.choice([1, 1, 2, 4]))
        )
    rows = numbered([*texts, *[texts[0]] * 100])
    assert run_near_duplicate_groups(
        spark, rows, 3, 0.9, block_docs=8
    ) == brute_force_near_duplicates(rows, 3, 0.9)


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g j"),
    ]
    assert run_near_duplicate_groups(spark, rows, 1, 0.9) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
    ]


def test_handles_short_blank_and_very_long_texts(spark):
    long_text = random_text(1, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "one\ttwo",
        "ONE\r\ntwo",
        "É",
        "é",
        "a b",
        long_text,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                replace_random_words(long_text, 1, 50),
                f"{long_text[:400_000]} {random_text(2, 80_000)}",
            ]
        )
    )
    assert run_near_duplicate_groups(
        spark, rows, 3, 0.9
    ) == brute_force_near_duplicates(rows, 3, 0.9)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    expected = [
        (1, text, "a"),
        (3, random_text(2, 100), "b"),
        (4, None, "c"),
        (5, "", "d"),
        (None, text, "e"),
    ]
    duplicates = [(2, replace_random_words(text, 1), "f"), expected[1], (6, text, "g")]
    deduped_df = drop_near_duplicates(
        create_df(spark, expected + duplicates, f"{DOCS_SCHEMA}, component_id string")
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
