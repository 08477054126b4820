"""Tests for the predefined corpus queries against the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import words_of
from tillhouse.llm import queries, sql


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_archive) -> dict[int, str]:
    return read_column_by_id(sample_archive, "documents", "text")


@pytest.mark.parametrize(
    "query",
    [queries.embedding_duplicates, queries.similar_documents, queries.nearest_vectors],
)
def test_query_matches_reference_sql(spark, sample_archive, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_archive}/{table}.parquet'"
            )
        expected = connection.sql(getattr(sql, query.__name__.upper()))
        result_df = query(spark, sample_archive)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_source_mix_meets_word_budget(spark, sample_archive, texts):
    rows = queries.source_mix(spark, sample_archive).collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(words_of(text)) for n, text in texts.items()
    }
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.02
    )


def test_assigns_every_document_to_one_of_40_balanced_shards(
    spark, sample_archive, texts
):
    rows = queries.byte_balanced_shards(spark, sample_archive).collect()
    assert sorted((row.doc_id, row.text_crc32) for row in rows) == sorted(
        (n, zlib.crc32(text.encode())) for n, text in texts.items()
    )
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) <= set(range(40))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 40 + max(
        row.size for row in rows
    )


def test_predicts_held_out_labels(spark, sample_archive):
    labels = read_column_by_id(sample_archive, "labels", "quality")
    rows = queries.quality_scores(spark, sample_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_span_dedup_empties_text_of_later_duplicates(spark, sample_archive, texts):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = {
        n
        for n, text in texts.items()
        if first_id_by_text[text] != n and len(words_of(text)) > 50
    }
    rows = queries.without_repeated_spans(spark, sample_archive).collect()
    assert len(rows) == len(texts)
    assert {row.text for row in rows if row.doc_id in duplicate_ids} == {""}


def test_scores_every_word_and_encodes_every_document(spark, sample_archive, texts):
    scored_rows = queries.backoff_scores(spark, sample_archive).collect()
    assert {row.doc_id: row.n_words for row in scored_rows} == {
        n: len(words_of(text)) for n, text in texts.items()
    }
    assert queries.encoded_documents(spark, sample_archive).filter(
        "round_trip"
    ).count() == len(texts)


def test_removes_boilerplate_lines_without_dropping_pages(spark, sample_archive):
    rows = queries.pages_without_boilerplate(spark, sample_archive).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(sample_archive, "pages", "url")
    )
    assert any(row.removed_lines for row in rows)
