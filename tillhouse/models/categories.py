"""Predict a product's category from its physical dimensions and numeric listing attributes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import UNKNOWN_CATEGORY
from tillhouse.models.features import fit_mean_centring, log_of_positive
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import PRODUCT_NUMERIC_COLUMNS

_CATEGORY_COL = "product_category_name"


def suggest_categories(
    products_df: DataFrame,
    test_percent: int = 20,
    min_category_fraction: float = 0.0002,
) -> DataFrame:
    """Return each product with its ``split`` and the category predicted by Gaussian naive Bayes.

    Labelled products are assigned to train or test by a hash of their id, so the split is stable across runs
    and accuracy can be evaluated on the ``test`` rows. Features are log-transformed, and missing or invalid
    values are imputed with the mean.

    Args:
        products_df: The product dimension table.
        test_percent: Percentage of labelled products held out from training.
        min_category_fraction: Minimum fraction of training products per category. Rarer categories are
            treated as typos and never predicted. This also bounds the model size.
    """
    split = (
        F.when(F.col(_CATEGORY_COL).isin(UNKNOWN_CATEGORY, ""), "unlabelled")
        .when(F.pmod(F.xxhash64("product_id"), F.lit(100)) < test_percent, "test")
        .otherwise("train")
    )
    log_features = (
        log_of_positive(F.col(name)).alias(name) for name in PRODUCT_NUMERIC_COLUMNS
    )
    examples_df = materialize(
        products_df.select(
            "product_id", _CATEGORY_COL, split.alias("split"), *log_features
        )
    )
    is_training = F.col("split") == "train"
    train_count, centred_cols = fit_mean_centring(
        examples_df.filter(is_training), PRODUCT_NUMERIC_COLUMNS
    )

    prediction = F.lit(None).cast("string")
    if train_count:
        categories = F.lit(
            _get_frequent_categories(
                examples_df.filter(is_training), min_category_fraction * train_count
            )
        )
        assembler = VectorAssembler(
            inputCols=list(PRODUCT_NUMERIC_COLUMNS), outputCol="features"
        )
        label = F.array_position(categories, F.col(_CATEGORY_COL)) - 1
        examples_df = assembler.transform(
            examples_df.withColumns(centred_cols)
        ).withColumn("label", label)
        model = NaiveBayes(modelType="gaussian").fit(
            examples_df.filter(is_training & (F.col("label") >= 0))
        )
        examples_df = model.transform(examples_df)
        prediction = F.get(categories, F.col("prediction").cast("int"))
    return examples_df.select(
        "product_id", _CATEGORY_COL, "split", prediction.alias("predicted_category")
    )


def _get_frequent_categories(train_df: DataFrame, min_count: float) -> list[str]:
    """Return categories with at least ``min_count`` products, most frequent first.

    Falls back to the single most frequent category if none meets the threshold.
    """
    counts_df = (
        train_df.groupBy(_CATEGORY_COL).count().orderBy(F.desc("count"), _CATEGORY_COL)
    )
    rows = counts_df.filter(F.col("count") >= min_count).collect() or counts_df.take(1)
    return [row[_CATEGORY_COL] for row in rows]
