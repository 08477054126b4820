import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import DOCS_SCHEMA, create_df, random_text
from tillhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from tillhouse.llm.quality import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, length: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "".join(random.Random(seed).choices("#$%&*+<>w0123 ", k=length))


def document(number: int) -> tuple:
    length = 5 + number % 150
    return number, (
        random_text(number, length) if number % 3 else junk(number, 6 * length)
    )


@pytest.fixture(scope="module")
def model(spark) -> ByteNetwork:
    labels = create_df(spark, [(n, int(n % 3 > 0)) for n in range(200)], LABELS_SCHEMA)
    return fit_quality_model(
        create_df(spark, map(document, range(400))), labels, steps=80
    )


def test_classifies_held_out_documents_accurately(spark, model):
    scored_rows = score_quality(
        create_df(spark, map(document, range(200, 400))), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 > 0) for row in scored_rows])
        >= 0.98
    )


def test_scores_full_text_not_just_prefix(model):
    clean_text = random_text(1, 40_000)
    corrupt_text = junk(1, 200_000)
    corrupt_score, clean_score = model.probabilities(
        pa.array([clean_text[:5000] + corrupt_text, corrupt_text[:5000] + clean_text])
    )
    assert corrupt_score < 0.1 < 0.9 < clean_score


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5 * CHUNK_BYTES]
)
def test_chunks_cover_every_convolution_window(length):
    text = random_text(length, length)[:length].encode()
    chunks, chunk_counts = chunk_texts(pa.array(["before", text, "after"], pa.binary()))
    text_chunks = [bytes(chunk) for chunk in chunks[1 : 1 + chunk_counts[1]]]
    assert text_chunks and all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 8] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    texts = pa.array([random_text(1, 30), junk(2, 200)])
    labels = np.array([1.0, 0.0])
    direction = [rng.normal(size=weights.shape) for weights in network]

    def compute_loss(step: float) -> float:
        perturbed = ByteNetwork(
            *(weights + step * delta for weights, delta in zip(network, direction))
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    gradient = network.gradient(chunk_texts(texts)[0], labels)
    directional_derivative = sum(
        (grad * delta).sum() for grad, delta in zip(gradient, direction)
    )
    assert (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7 == pytest.approx(
        directional_derivative, rel=1e-4
    )


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(spark):
    docs = create_df(spark, map(document, range(60)))
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    noisy_labels = [*labels, *labels[:9], (None, 1), (999, 0), (5, None), (6, 7)]
    baseline_model = fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), sample_rows=40, steps=5
    )
    noisy_model = fit_quality_model(
        docs.union(docs),
        create_df(spark, noisy_labels, LABELS_SCHEMA),
        sample_rows=40,
        steps=5,
    )
    assert all(np.array_equal(*weights) for weights in zip(baseline_model, noisy_model))


def test_handles_edge_case_rows_and_column_name_collision(spark, model):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, "w1 w2", "old"),
        (3, "w1 w2", "old"),
        (None, "w1 w2", "old"),
    ]
    scored_rows = score_quality(
        create_df(spark, rows, f"{DOCS_SCHEMA}, score string"), model
    ).collect()
    assert len(scored_rows) == 5 and all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(row.text or "", row.score) for row in scored_rows}) == 2


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert score_quality(create_df(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(create_df(spark, []), model).collect() == []
