from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, create_df, random_text
from tillhouse.llm import tokenizer
from tillhouse.llm.queries import TOKENIZER_MODEL, read_table
from tillhouse.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "w1 w2 w3 w4"
# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXT = "#$% &*+ <#> "


def write_tables(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, "en", source, 0, "clash") for doc_id, text, source in documents
    ]
    create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, score string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output for a clean corpus with injected low-quality, duplicate and edge-case rows."""
    clean = [(n, f"{random_text(n, 120)}\n{FOOTER}", "ab"[n % 2]) for n in range(200)]
    low_quality = [(n, LOW_QUALITY_TEXT * (n - 190), "a") for n in range(200, 240)]
    duplicates = [
        (300, clean[0][1], "a"),
        (301, replace_random_words(random_text(1, 120), 1), "b"),
        clean[3],
    ]
    edge_cases = [
        (400, random_text(400, 30_000), None),
        (None, random_text(401, 50), None),
    ]
    labels = [(n, int(n < 200)) for n in range(150, 230)]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        clean + low_quality + duplicates + edge_cases,
        labels,
    )
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_classifier_drops_only_low_quality_documents(planted):
    id_counts = Counter(row.doc_id for row in planted["quality_classifier"])
    assert id_counts == Counter([*range(200), 3, 300, 301, 400, None])


def test_removes_footer_and_recomputes_n_chars(planted):
    rows = planted["line_dedup"]
    assert len(rows) == len(planted["quality_classifier"])
    assert all(
        row.text == random_text(row.doc_id, 120)
        for row in rows
        if row.doc_id in range(200)
    )
    assert all(row.n_chars == len(row.text) for row in rows)


def test_drops_boilerplate_only_documents(spark):
    texts = [FOOTER, f"{FOOTER}\n ", f"own\n{FOOTER}", None, ""]
    docs = create_df(
        spark,
        [(doc_id, text, "en", "a", 0) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    actual = corpus_pipeline.drop_boilerplate_lines(spark, docs, "").collect()
    assert {row.doc_id: row.text for row in actual} == {2: "own", 3: None, 4: ""}


def test_keeps_one_intact_copy_of_heavily_duplicated_document(spark):
    texts = [random_text(0, 60)] * 20 + [random_text(seed, 60) for seed in range(1, 41)]
    docs = create_df(
        spark,
        [(n, f"{text}\n{FOOTER}", "en", "a", 0) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    docs = materialize(corpus_pipeline.drop_boilerplate_lines(spark, docs, ""))
    actual = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {row.doc_id: row.text for row in actual} == {
        n: texts[n] for n in (0, *range(20, 60))
    }


def test_dedup_keeps_one_document_per_group(planted):
    assert Counter(row.doc_id for row in planted["jaccard_dedup"]) == Counter(
        [*range(200), 400, None]
    )


def test_mixing_upsamples_documents_by_source_weight(planted):
    rows_per_source = Counter(row.source for row in planted["source_mixing"])
    assert rows_per_source["a"] == 200 and 100 < rows_per_source["b"] < 200


def test_intermediate_stages_return_document_columns(planted):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(planted[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_decoded_tokens_match_mixing_output(spark, planted):
    rows = [(row.doc_id, row.token_ids) for row in planted["sentencepiece"]]
    encoded_df = create_df(spark, rows, "doc_id long, token_ids array<int>")
    decoded_rows = tokenizer.decode(
        encoded_df, tokenizer.resolve_model_path(TOKENIZER_MODEL)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(
        (row.doc_id, row.text) for row in planted["source_mixing"]
    )


@pytest.mark.parametrize(
    "documents",
    [[], [(None, None, None), (1, "", None), (1, "", None)]],
    ids=["empty", "nulls"],
)
def test_corpus_without_words_or_labels_returns_empty_result(
    spark, tmp_path, documents
):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents, [])
        ).collect()
        == []
    )


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def spy_stage(spark, docs, data_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        assert not any(file.exists() for file in input_files[1:-1])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 5)
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, "text", "a")], [])
    )
    assert [file.exists() for file in input_files] == [True, False, False, False, True]
    assert [row.doc_id for row in result_df.collect()] == [1]


def test_cli_writes_result_and_rejects_existing_output_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    documents = [(n, random_text(n, 20), "a") for n in range(4)]
    argv = [write_tables(spark, tmp_path, documents, []), str(tmp_path / "tokens")]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert pq.read_table(tmp_path / "tokens")["round_trip"].to_pylist() == [True] * 6


def test_filters_low_quality_documents_from_sample_corpus(spark, sample_archive):
    rows = corpus_pipeline.run(spark, sample_archive).drop("token_ids").collect()
    labels = pq.read_table(f"{sample_archive}/labels.parquet").to_pylist()
    low_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 0}
    assert len(low_quality_ids & {row.doc_id for row in rows}) <= 0.05 * len(
        low_quality_ids
    )
    assert all(row.round_trip for row in rows)
