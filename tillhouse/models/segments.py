"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEEDS = (1, 2, 3)


def segment_buyers(buyers_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each buyer a k-means ``segment``, numbered from lowest to highest revenue.

    The features are recency, log order count and log revenue, each scaled to unit variance.

    Args:
        buyers_df: One row per buyer with ``recency_days``, ``order_count`` and ``revenue``. It is
            read several times.
        num_segments: The number of clusters.
    """
    output_cols = ("customer_unique_id", "recency_days", "order_count", "revenue")
    features = (F.col("recency_days"), F.ln("order_count"), F.log1p("revenue"))
    feature_stats = buyers_df.agg(
        *(
            F.struct(
                F.avg(feature),
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
            )
            for feature in features
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers_df.select(*output_cols, F.lit(1).alias("segment"))

    scaled_features = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    features_df = buyers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_kmeans(features_df, num_segments)
    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment_ids = F.lit(
        [
            ranked_clusters.index(cluster) + 1
            for cluster in range(len(centroid_revenues))
        ]
    )
    return model.transform(features_df).select(
        *output_cols, F.get(segment_ids, "prediction").alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
