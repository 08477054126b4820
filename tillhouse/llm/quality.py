"""Train a document quality classifier on labelled examples and use it to score a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.byte_network import ByteNetwork, train_network
from tillhouse.llm.frames import bounded_sample, select_id_and_text
from tillhouse.llm.workers import map_column
from tillhouse.runtime import staged


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 32 << 20,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a byte-level convolutional network on a bounded sample of untruncated labelled texts.

    Text is the only feature. Labels other than 0 and 1, and labels with a null or unknown id, are ignored;
    multiple labels for an id are averaged. Rows are deduplicated and null text is treated as empty. With no
    labelled documents, the model scores every text 0.5. Training is deterministic for the same rows and seed.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``quality`` columns, where 1 is high quality and 0 is low quality.
        sample_rows: Maximum number of training documents.
        sample_bytes: Maximum total size of the training text, in bytes.
        steps: Number of training batches.
        seed: Random seed for weight initialization and batch sampling.
    """
    docs = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, sample_rows, "doc_id"))
    labelled = docs.join(sampled_labels, "doc_id").select(
        F.xxhash64("doc_id", "text").alias("draw"), "text", "label"
    )
    with staged(labelled.fillna({"text": ""})) as examples:
        sizes = examples.select("draw", F.octet_length("text").alias("size")).filter(
            F.col("size") <= sample_bytes
        )
        sizes = sizes.distinct().orderBy("draw").limit(sample_rows)
        within_budget = sizes.withColumn(
            "total", F.sum("size").over(Window.orderBy("draw"))
        )
        within_budget = F.broadcast(
            within_budget.filter(F.col("total") <= sample_bytes)
        )
        sample = (
            examples.join(within_budget, "draw", "left_semi")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
    return train_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that ``text`` is high quality.

    Texts are never truncated, and null text is scored as empty. Rows are scored independently, so identical
    texts get the same score and empty input produces an empty result. An existing ``score`` column is
    overwritten; all other columns pass through and are not used as features.
    """
    text = F.col("text").cast("string")
    return docs.withColumn(
        "score",
        map_column(
            docs.sparkSession,
            text,
            lambda texts: pa.array(model.probabilities(texts)),
            "double",
        ),
    )
