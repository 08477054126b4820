"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A broadcast hash table with this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the columns. A 64-bit hash would collide across billions of rows."""
    return F.struct(
        F.xxhash64(F.lit(1), *columns).alias("high"),
        F.xxhash64(F.lit(2), *columns).alias("low"),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any input columns of the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(input_cols | {name: F.col(name) for name in result_cols}).values()
    )


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key_col``."""
    bucket = F.pmod(F.xxhash64(F.lit("sample"), key_col), F.lit(max(df.count(), 1)))
    # Without the filter, every partition would send `max_rows` rows to the global limit.
    return (
        df.filter(bucket < 2 * max_rows + 100)
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )


def broadcast_ids_if_small(ids_df: DataFrame) -> DataFrame:
    """Broadcast materialized ids if they are few enough, so a semi or anti join avoids shuffling the text."""
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
