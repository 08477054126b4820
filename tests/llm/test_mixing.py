import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, random_text, uses_python_workers
from tillhouse.llm.mixing import mix_sources, explode_copies

DOCS_SCHEMA = "doc_id long, text string, source string"


def documents(
    docs_per_source: dict[str | None, int], max_words: int = 40
) -> list[tuple]:
    rng = random.Random(1)
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return [
        (doc_id, random_text(doc_id, rng.randint(1, max_words)), source)
        for doc_id, source in enumerate(sources)
    ]


def count_sampled_words(rows) -> Counter:
    words_per_source = Counter()
    for row in rows:
        words_per_source[row.source] += row.taken
    return words_per_source


def test_redistributes_capped_source_shortfall_by_weight(spark):
    rows = [
        (1, random_text(1, 10), "a"),
        (2, random_text(2, 100), "b"),
        (3, random_text(3, 90), None),
    ]
    actual = mix_sources(
        create_df(spark, rows, DOCS_SCHEMA), (3, 1, 2), budget=1.5
    ).collect()
    # The budget is 300 words: source "a" is capped at 20, then the null source at 180, and "b" gets the remainder.
    assert {row.source: row.target for row in actual} == {
        "a": 20.0,
        "b": 100.0,
        None: 180.0,
    }
    assert {row.source: row.copies for row in actual} == {"a": 2, "b": 1, None: 2}


def test_each_source_is_within_half_a_document_of_target(spark):
    docs = create_df(
        spark, documents({"hot": 900, "mid": 300, "small": 20, None: 200}), DOCS_SCHEMA
    )
    mixed_df = mix_sources(
        docs, {"hot": 2, "mid": 2, "small": 1, None: 0.3}, budget=0.9, max_copies=3
    )
    assert not uses_python_workers(mixed_df)
    rows = mixed_df.collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(0.9 * sum(row.size for row in rows))
    assert all(
        abs(sampled_words - targets[source]) <= 20
        for source, sampled_words in count_sampled_words(rows).items()
    )
    for row in rows:
        assert row.copies - math.floor(row.target / row.source_size) in (0, 1)
        assert row.taken == row.copies * row.size <= 3 * row.size


def test_sample_is_prefix_of_pareto_ranking(spark):
    docs = create_df(spark, documents({"only": 400}), DOCS_SCHEMA)
    uniform_col = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    rows = mix_sources(docs.withColumn("u", uniform_col), [1], budget=0.3).collect()
    total_weighted_size = sum(math.log1p(row.size) * row.size for row in rows)

    def compute_pareto_rank(row) -> float:
        inclusion_prob = row.target * math.log1p(row.size) / total_weighted_size
        return (row.u / (1 - row.u)) / (inclusion_prob / (1 - inclusion_prob))

    expected, sampled_words = set(), 0
    for row in sorted(rows, key=compute_pareto_rank):
        if sampled_words + row.size / 2 > row.target:
            break
        expected.add(row.doc_id)
        sampled_words += row.size
    assert {row.doc_id for row in rows if row.copies} == expected


def test_inclusion_probability_is_proportional_to_priority(spark):
    docs = create_df(
        spark, [(doc_id, "two words", "s") for doc_id in range(4000)], DOCS_SCHEMA
    )
    mixed_df = mix_sources(
        docs, [1], budget=0.4, priority=lambda _: 1.0 + 2 * (F.col("doc_id") % 2)
    )
    sampling_rates = dict(
        mixed_df.groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()
    )
    assert sampling_rates == {
        0: pytest.approx(0.2, abs=0.03),
        1: pytest.approx(0.6, abs=0.03),
    }


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, documents({"a": 150, "b": 150}), DOCS_SCHEMA)
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(df, (1, 2), seed=seed).select("doc_id", "copies").collect())
        for df, seed in ((docs, 0), (docs.repartition(7, "text"), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_null_blank_long_and_duplicate_rows(spark):
    duplicates = [(7, "the same row", "a")] * 3
    edge_cases = [
        (1, None, "a"),
        (2, " \t\n", "a"),
        (None, "no id", None),
        (3, random_text(3, 200_000), "b"),
        (4, "", "mute"),
    ]
    rows = mix_sources(
        create_df(spark, edge_cases + duplicates, DOCS_SCHEMA), (3, 1, 2), budget=1.5
    ).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == {
        (1, 0): 1,
        (2, 0): 1,
        (None, 2): 1,
        (3, 200_000): 1,
        (4, 0): 1,
        (7, 3): 3,
    }
    assert len({row.copies for row in rows if row.doc_id == 7}) == 1
    assert [(row.target, row.taken) for row in rows if row.source == "mute"] == [
        (0.0, 0)
    ]


def test_source_without_weight_is_not_sampled(spark):
    rows = mix_sources(
        create_df(spark, documents({"a": 5, "b": 5}), DOCS_SCHEMA), {"a": 1}
    ).collect()
    assert count_sampled_words(rows)["b"] == 0


def test_handles_column_name_collisions_and_assigns_copy_numbers(spark):
    docs = create_df(
        spark,
        [(1, "a b", "s", "big", "mine", "kept")],
        f"{DOCS_SCHEMA}, size string, row string, rank string",
    )
    rows = explode_copies(mix_sources(docs, [1], budget=2)).collect()
    assert sorted((row.copy_no, row.size, row.row, row.rank) for row in rows) == [
        (0, 2, "mine", "kept"),
        (1, 2, "mine", "kept"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        explode_copies(
            mix_sources(create_df(spark, [], DOCS_SCHEMA), (3, 1, 2))
        ).collect()
        == []
    )
