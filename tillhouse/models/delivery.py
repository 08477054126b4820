"""Predict delivery time and late-delivery risk from features available at purchase time.

Both models have two stages. A regularised regression learns the effect of the promised delivery
time, weight, freight, season, and seller and customer state. Routes and sellers, whose cardinality
is too high for individual coefficients, then each get a residual correction, computed by
aggregation and shrunk towards zero for groups with few examples.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.delivery import ABANDONED_STATUSES
from tillhouse.analytics.grain import join_customer, filter_by_status
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    is_later_day,
    seconds_between,
    timestamp_ntz_literal,
)
from tillhouse.models.features import fit_mean_centring, log_of_positive
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import (
    DELIVERED,
    DerivedStarSchema,
    StarSchema,
    loadable_items,
)
from tillhouse.operators.versions import arrival_order, top_per_group
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import ITEMS

_PURCHASED_AT_COL = "order_purchase_timestamp"
_DELIVERED_AT_COL = "order_delivered_customer_date"
_ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

_NUMERIC_FEATURES = (
    "promised",
    "rushed",
    "distant",
    "unpromised",
    "weight",
    "freight",
    "within_state",
)
_CATEGORICAL_FEATURES = ("seller_state", "customer_state", "season")
_NUM_HASH_FEATURES = 256
_RESIDUAL_GROUP_KEYS = (("seller_state", "customer_state"), ("seller_id",))

# Promised times outside this range are often date errors, so each tail gets a separate slope.
_TYPICAL_PROMISED_DAYS_RANGE = (1, 120)

# Number of buckets between the purchase and the end of the estimated delivery date.
_NUM_WAIT_BUCKETS = 20


@dataclass(frozen=True)
class Objective:
    """A model's training objective.

    Attributes:
        regression: Builds the first-stage estimator for a given L2 penalty.
        score: Extracts the linear score from the first-stage output.
        expected: The inverse link function, which maps a score to the expected label.
        curvature: The second derivative of the loss, given the expected label.
        prior: Shrinkage strength: the summed curvature at which an effect is shrunk by half.
    """

    regression: Callable[[float], Estimator]
    score: Callable[[], Column]
    expected: Callable[[Column], Column]
    curvature: Callable[[Column], Column]
    prior: float


LEAST_SQUARES = Objective(
    regression=lambda penalty: LinearRegression(
        regParam=penalty, standardization=False
    ),
    score=lambda: F.col("prediction"),
    expected=lambda score: score,
    curvature=lambda _: F.lit(1.0),
    prior=15.0,
)

LOG_LOSS = Objective(
    regression=lambda penalty: LogisticRegression(
        family="binomial", regParam=penalty, standardization=False, maxIter=20, tol=1e-4
    ),
    score=lambda: vector_to_array(F.col("rawPrediction"))[1],
    expected=lambda score: 1 / (1 + F.exp(-score)),
    curvature=lambda probability: probability * (1 - probability),
    prior=3.0,
)


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted two-stage model that scores the output of :func:`build_features`."""

    objective: Objective
    centred: dict[str, Column]
    regression: Model
    corrections: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, objective: Objective) -> "DeliveryModel | None":
        """Fit on feature rows with a ``label`` and an ``importance`` weight. Return None for empty input."""
        row_count, centred_cols = fit_mean_centring(train_df, _NUMERIC_FEATURES)
        if not row_count:
            return None
        estimator = objective.regression(objective.prior / row_count).setWeightCol(
            "importance"
        )
        first_stage = cls(
            objective,
            centred_cols,
            estimator.fit(_assemble_features(train_df, centred_cols)),
        )

        expected = F.col("expected")
        sample_weight = F.col("importance")
        hessian = F.sum(sample_weight * objective.curvature(expected)) + objective.prior
        newton_step = (
            F.sum(sample_weight * (F.col("label") - expected)) / hessian
        ).alias("correction")
        predictions_df = first_stage.predict(train_df)
        corrections = {
            keys: predictions_df.groupBy(*keys).agg(newton_step)
            for keys in _RESIDUAL_GROUP_KEYS
        }
        return replace(first_stage, corrections=corrections)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted label to each feature row as ``expected``."""
        scored_df = self.regression.transform(
            _assemble_features(features_df, self.centred)
        )
        scored_df = scored_df.withColumn("score", self.objective.score())
        for keys, corrections_df in self.corrections.items():
            scored_df = (
                join_lookup(scored_df, corrections_df, keys, "left")
                .withColumn("score", F.col("score") + F.zeroifnull("correction"))
                .drop("correction")
            )
        return scored_df.select(
            *features_df.columns,
            self.objective.expected(F.col("score")).alias("expected"),
        )


def build_features(
    shipments_df: DataFrame, star: StarSchema, *passthrough_cols: Column | str
) -> DataFrame:
    """Build purchase-time features for items or orders, retaining ``passthrough_cols``."""
    promised_days = (
        seconds_between(F.col(_PURCHASED_AT_COL), F.col(_ESTIMATED_DELIVERY_COL))
        / SECONDS_PER_DAY
    )
    log_promised_days = F.signum(promised_days) * F.log1p(F.abs(promised_days))
    log_min_days, log_max_days = map(math.log1p, _TYPICAL_PROMISED_DAYS_RANGE)
    enriched_df = join_lookup(shipments_df, star.sellers, "seller_id", "left")
    enriched_df = join_lookup(enriched_df, star.products, "product_id", "left")
    return (
        join_customer(enriched_df, star, "left")
        .select(
            *passthrough_cols,
            _PURCHASED_AT_COL,
            log_promised_days.alias("promised"),
            F.least(log_promised_days - log_min_days, F.lit(0.0)).alias("rushed"),
            F.greatest(log_promised_days - log_max_days, F.lit(0.0)).alias("distant"),
            log_promised_days.isNull().cast("double").alias("unpromised"),
            log_of_positive(F.col("product_weight_g")).alias("weight"),
            log_of_positive(F.col("freight_value")).alias("freight"),
            (F.col("seller_state") == F.col("customer_state"))
            .cast("double")
            .alias("within_state"),
            F.month(_PURCHASED_AT_COL).cast("string").alias("season"),
            "seller_id",
            "seller_state",
            "customer_state",
        )
        .fillna("unknown", ["seller_id", "seller_state", "customer_state"])
    )


def predict_delivery_days(star: DerivedStarSchema, cutoff: date) -> DataFrame:
    """Train on delivered items purchased before the cutoff and predict delivery days for later ones.

    The target is log-transformed, so the model predicts the typical delivery time and is not
    skewed by a few outliers. The items of an order arrive together, so they are weighted to count
    as one example.
    """
    delivery_days = F.col("delivery_time_days")
    delivered_df = filter_by_status(star.promised_facts).filter(delivery_days >= 0)
    target_cols = (
        delivery_days.alias("actual_days"),
        F.log1p(delivery_days).alias("label"),
    )
    features_df = build_features(
        delivered_df, star, "fact_key", "order_id", *target_cols
    )
    train_df, test_df = _train_test_split(
        features_df, F.col(_PURCHASED_AT_COL) < timestamp_ntz_literal(cutoff)
    )
    weights_df = train_df.groupBy("order_id").agg(
        (1 / F.count("*")).alias("importance")
    )
    predictions_df = _fit_and_predict(
        materialize(join_lookup(train_df, weights_df, "order_id")),
        test_df,
        LEAST_SQUARES,
    )
    predicted_days = F.greatest(F.expm1("expected"), F.lit(0.0))
    return predictions_df.select(
        "fact_key", "actual_days", predicted_days.alias("predicted_days")
    )


def predict_late_risk(star: DerivedStarSchema, cutoff: date) -> DataFrame:
    """Train a late-delivery classifier on delivered orders purchased before the cutoff and score later ones."""
    features_df = _build_order_features(star).filter(F.isnotnull("is_late"))
    predictions_df = _fit_and_predict(
        *_train_test_split(
            features_df, F.col(_PURCHASED_AT_COL) < timestamp_ntz_literal(cutoff)
        ),
        LOG_LOSS,
    )
    return predictions_df.select(
        "order_id", "is_late", F.col("expected").alias("late_probability")
    )


def predict_open_order_risk(
    star: DerivedStarSchema, as_of: date | None = None
) -> DataFrame:
    """Train a late-delivery classifier on all delivered orders and score the open orders.

    An order past its estimated delivery date has probability 1. For other orders, the probability
    grows with elapsed time, because fewer and fewer on-time orders take that long.

    Args:
        star: The star schema.
        as_of: The date at which to score open orders. Defaults to the latest purchase date.
    """
    as_of_date = F.lit(
        as_of
        or star.orders.agg(F.max(F.col(_PURCHASED_AT_COL).cast("date"))).first()[0]
    ).cast("date")
    is_open = ~F.col("order_status").isin(DELIVERED, *ABANDONED_STATUSES) & F.isnull(
        _DELIVERED_AT_COL
    )
    delivered_df, open_df = _train_test_split(
        _build_order_features(star).filter(is_open | F.isnotnull("is_late")), ~is_open
    )
    is_overdue = is_later_day(as_of_date, F.col(_ESTIMATED_DELIVERY_COL))
    prior_risk = F.col("expected")
    survival_prob = F.get(
        F.lit(_on_time_survival_curve(delivered_df.filter(~F.col("is_late")))),
        _elapsed_wait_buckets(as_of_date),
    )
    posterior_risk = F.coalesce(
        prior_risk / (prior_risk + (1 - prior_risk) * survival_prob), F.lit(1.0)
    )
    return (
        _fit_and_predict(delivered_df, open_df.filter(~is_overdue), LOG_LOSS)
        .unionByName(open_df.filter(is_overdue), allowMissingColumns=True)
        .select("order_id", "order_status", posterior_risk.alias("late_probability"))
    )


def _build_order_features(star: DerivedStarSchema) -> DataFrame:
    """Build features for orders with an estimated delivery date, using each order's first item, if any.

    A delivered order ``is_late`` if it arrived on a later calendar day than estimated.
    """
    sort_order = [F.asc("order_item_id"), arrival_order().desc()]
    first_items_df = top_per_group(
        loadable_items(star.raw.rows(ITEMS)), ["order_id"], sort_order, 1
    )
    orders_df = star.orders.dropna(
        subset=[_PURCHASED_AT_COL, _ESTIMATED_DELIVERY_COL]
    ).join(first_items_df, "order_id", "left")
    is_late = F.when(
        F.col("order_status") == DELIVERED,
        is_later_day(F.col(_DELIVERED_AT_COL), F.col(_ESTIMATED_DELIVERY_COL)),
    )
    target_cols = (is_late.alias("is_late"), is_late.cast("double").alias("label"))
    passthrough_cols = (
        "order_id",
        "order_status",
        _ESTIMATED_DELIVERY_COL,
        _DELIVERED_AT_COL,
        *target_cols,
        F.lit(1.0).alias("importance"),
    )
    return build_features(orders_df, star, *passthrough_cols)


def _elapsed_wait_buckets(as_of_date: Column) -> Column:
    """Return how many buckets of an order's delivery window have elapsed at the start of ``as_of_date``."""
    allowed_days = F.greatest(
        F.datediff(
            F.col(_ESTIMATED_DELIVERY_COL).cast("date"),
            F.col(_PURCHASED_AT_COL).cast("date"),
        )
        + 1,
        F.lit(1),
    )
    elapsed_days = F.greatest(
        F.datediff(as_of_date.cast("date"), F.col(_PURCHASED_AT_COL).cast("date")),
        F.lit(0),
    )
    return F.floor(_NUM_WAIT_BUCKETS * elapsed_days / allowed_days).cast("int")


def _on_time_survival_curve(on_time_df: DataFrame) -> list[float]:
    """Return the fraction of on-time orders still undelivered at the start of each wait bucket."""
    bucket_counts = dict(
        on_time_df.groupBy(_elapsed_wait_buckets(F.col(_DELIVERED_AT_COL)))
        .count()
        .collect()
    )
    undelivered_counts = [
        sum(count for bucket, count in bucket_counts.items() if bucket >= i)
        for i in range(_NUM_WAIT_BUCKETS)
    ]
    return [(count + 1) / (undelivered_counts[0] + 1) for count in undelivered_counts]


def _train_test_split(
    features_df: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(features_df)
    return materialized_df.filter(is_training), materialized_df.filter(~is_training)


def _fit_and_predict(
    train_df: DataFrame, inference_df: DataFrame, objective: Objective
) -> DataFrame:
    """Fit on ``train_df`` and score ``inference_df``. Return no rows if the training set is empty."""
    model = DeliveryModel.fit(train_df, objective)
    return (
        model.predict(inference_df)
        if model
        else inference_df.limit(0).withColumn("expected", F.lit(0.0))
    )


def _assemble_features(
    features_df: DataFrame, centred_cols: dict[str, Column]
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="hashed",
        numFeatures=_NUM_HASH_FEATURES,
    )
    numeric_cols = {f"centred_{name}": value for name, value in centred_cols.items()}
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )
    return assembler.transform(hasher.transform(features_df.withColumns(numeric_cols)))
