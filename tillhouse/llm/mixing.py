"""Mix sources to target weights by Pareto order sampling, using only built-in Spark functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document. The remaining 0.4
is a sample with a fixed word count: documents are ranked by their random odds divided by their inclusion odds,
and selected in that order until the target is met. See Rosén, "On sampling with probability proportional to
size" (1997).

No source is fully sorted. A histogram of its ranks identifies the bucket (``cell``) containing the sample cutoff,
and only that bucket is sorted. Its size is roughly the square root of the source's document count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import WORD_PATTERN, unwrap_rows, wrap_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize, staged

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Each source's selected word count is within half a document of its target. The result depends on the
    seed, but not on row order or partitioning.

    Null or blank texts have size 0 and get only the guaranteed copies; long texts are counted in full.
    A null source is treated like any other source. Rows with the same ``doc_id`` (including null), text and
    source tie, and are selected or skipped together. Empty input produces an empty result.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: Mapping from source to weight, defaulting to 0; or a sequence of weights assigned round-robin
            to the sources in code point order, nulls last.
        budget: Size of the mix, as a multiple of the total word count.
        max_copies: Maximum copies per document. A capped source's shortfall is redistributed to the others by weight.
        priority: Maps a document's size to a value proportional to its sampling probability. May also
            reference columns of ``docs``. The default slightly favours full texts over fragments.
        seed: Random seed for sampling.

    Returns:
        All input rows, with ``size`` in words, the source's ``source_size`` and ``target``, the selected word
        count ``taken``, and ``copies``. These overwrite input columns with the same names.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    # Wrap the source in a struct to make the join key null-safe.
    annotated = wrap_rows(
        docs,
        source=F.struct("source"),
        size=size,
        priority=priority(size),
        draw=uniform_draw,
    )
    annotated = annotated.withColumn(
        "priority", F.greatest(F.nanvl("priority", F.lit(0.0)), F.lit(0.0))
    )
    with staged(annotated.drop("row")) as doc_stats:
        quotas = materialize(_compute_quotas(doc_stats, weights, budget, max_copies))
        sampling_plan = materialize(
            quotas.join(
                _find_sample_cutoffs(_with_pareto_rank(doc_stats, quotas)),
                "source",
                "left",
            )
        )
    is_sampled = (F.col("chance") > 0) & (
        (F.col("cell") < F.col("last_cell")) | (F.col("rank") <= F.col("last_rank"))
    )
    mixed = _with_pareto_rank(annotated, sampling_plan).withColumn(
        "copies", F.col("certain") + F.when(is_sampled, 1).otherwise(0)
    )
    mixed = mixed.withColumn("taken", F.col("copies") * F.col("size"))
    return unwrap_rows(mixed, "size", "source_size", "target", "taken", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a zero-based ``copy_no``."""
    rows = wrap_rows(mixed.filter(F.col("copies") > 0), last=F.col("copies") - 1)
    return unwrap_rows(
        rows.withColumn("copy_no", F.explode(F.sequence(F.lit(0), "last"))), "copy_no"
    )


def _source_weight(weights: Weights) -> Column:
    source = F.col("source.source")
    if isinstance(weights, Mapping):
        return F.coalesce(
            *(
                F.when(source.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            F.lit(0.0)
        )
    weight_index = (
        F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    ) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_index]


def _compute_quotas(
    doc_stats: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies and remaining word count to sample.

    The unpartitioned windows here process only one row per source.
    """
    source_stats = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, which keeps reruns deterministic.
        F.sum((F.col("priority") * F.col("size")).cast("decimal(38,12)"))
        .cast("double")
        .alias("mass"),
        F.ceil(F.sqrt(F.count("*"))).alias("cells"),
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    # Water-filling: words per unit of weight if only the preceding sources are capped. The maximum is the actual rate.
    words_per_weight = F.try_divide(
        budget * F.sum(size).over(global_window)
        - (F.sum(cap).over(saturation_window) - cap),
        F.when(
            weight > 0,
            F.sum(weight).over(global_window)
            - F.sum(weight).over(saturation_window)
            + weight,
        ),
    )
    return (
        source_stats.withColumn("weight", _source_weight(weights))
        .withColumn("level", F.coalesce(words_per_weight, F.lit(0.0)))
        .withColumn(
            "target",
            F.least(cap.cast("double"), weight * F.max("level").over(global_window)),
        )
        .withColumn(
            "certain",
            F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int"),
        )
        .withColumn("wanted", F.col("target") - F.col("certain") * size)
        .drop("weight", "level")
    )


def _with_pareto_rank(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each document's inclusion probability, its Pareto rank Q scaled to Q / (1 + Q), and its rank bucket."""
    probability = F.col("chance")
    uniform_draw = F.col("draw")
    raw_probability = F.coalesce(
        F.try_divide(F.col("wanted") * F.col("priority"), F.col("mass")), F.lit(0.0)
    )
    return (
        join_lookup(doc_stats, quotas, "source")
        .withColumn(
            "chance",
            F.when(F.col("size") > 0, F.least(raw_probability, F.lit(1.0))).otherwise(
                0.0
            ),
        )
        .withColumn(
            "rank",
            uniform_draw
            * (1 - probability)
            / (uniform_draw * (1 - probability) + (1 - uniform_draw) * probability),
        )
        .withColumn("cell", F.floor(F.col("rank") * F.col("cells")))
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff bucket and the highest rank selected within it, if any."""

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    ranked = ranked.filter(F.col("chance") > 0)
    cutoff_buckets = (
        ranked.groupBy("source", "wanted", "cell")
        .agg(F.sum("size").alias("words"))
        .withColumn("left", F.col("wanted") - sum_preceding_words("cell"))
        .filter(F.col("left") >= 0)
        .groupBy("source")
        .agg(F.max("cell").alias("cell"), F.min("left").alias("left"))
    )
    return (
        join_lookup(ranked, materialize(cutoff_buckets), ["source", "cell"])
        .groupBy("source", "cell", "left", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "fits", sum_preceding_words("rank") + F.col("words") / 2 <= F.col("left")
        )
        .groupBy("source")
        .agg(
            F.max("cell").alias("last_cell"),
            F.max(F.when(F.col("fits"), F.col("rank"))).alias("last_rank"),
        )
    )
