"""Queries that apply each corpus operator to a full table in a directory of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.llm import (
    backoff,
    boilerplate,
    embedding_dedup,
    jaccard,
    mixing,
    nearest,
    quality,
    sharding,
    span_dedup,
    tokenizer,
    web_pages,
)
from tillhouse.llm.byte_network import ByteNetwork

MIN_QUALITY_SCORE = 0.3
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, stored as a single file or a directory of part files."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix sized at 150% of the corpus, with source weights 3, 1, 2."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards, with a checksum of its text after sharding."""
    return sharding.shard_by_bytes(
        read_table(spark, data_dir, "documents"), shards=40
    ).select(
        "doc_id",
        "size",
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and are connected by cosine similarity of at least 0.93."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether its token ids decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = tokenizer.encode(
        docs, tokenizer.resolve_model_path(TOKENIZER_MODEL), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that appeared earlier in the corpus from each document."""
    cleaned = span_dedup.remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "repeated_spans", "removed_chars")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and flag whether it was held out from training."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove boilerplate lines repeated across its host."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web_pages.host(F.col("url")).alias("host"),
        web_pages.extract_visible_text(F.col("html")).alias("text"),
    )
    return boilerplate.remove_boilerplate(pages, site=F.col("host"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th vector id, quantizing components to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", nearest.quantize(F.col("embedding"), 1024).alias("embedding")
    )
    return nearest.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)
