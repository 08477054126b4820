"""Corpus preprocessing pipeline: quality filtering, boilerplate removal, deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables. All
stages except the last return the ``documents`` schema and drop any extra columns. Every stage processes the full
text without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.llm import boilerplate, jaccard, mixing, quality, tokenizer
from tillhouse.llm.frames import WORD_PATTERN
from tillhouse.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX_OPTIONS,
    TOKENIZER_MODEL,
    quality_model,
    read_table,
)
from tillhouse.runtime import materialize, staged, start_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality score is below ``MIN_QUALITY_SCORE``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    scored_df = quality.score_quality(docs, quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in many documents from the same source, and recompute ``n_chars``.

    Documents have no URL, so ``source`` is the site key, with null as its own site. Identical texts count once,
    so a heavily duplicated document stays intact for the next stage to deduplicate. Documents containing only
    boilerplate are dropped. All other rows are kept, including duplicates and rows that had no text on input.
    """
    cleaned_df = boilerplate.remove_boilerplate(
        docs, site=F.col("source"), count_copies=False
    )
    filtered_df = cleaned_df.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle Jaccard similarity >= 0.8, keeping the lowest id per group.

    Exact duplicate rows are reduced to one. Rows with no words or a null id are not grouped and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to approximate its target share of the word count.

    A document sampled twice yields two identical rows. Duplicate input rows are sampled or dropped together.
    """
    return mixing.explode_copies(mixing.mix_sources(docs, **MIX_OPTIONS)).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as token ids and verify the round trip by decoding. Null text yields nulls."""
    encoded_df = tokenizer.encode(
        docs, tokenizer.resolve_model_path(TOKENIZER_MODEL), verify=True
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results through shared scratch storage.

    Each intermediate result is deleted once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *early_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in early_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a filtered and mixed corpus of token ids."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run locally on this many cores, without spark-submit",
    )
    args = parser.parse_args(argv)
    spark = start_session(args.local_cores)
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
