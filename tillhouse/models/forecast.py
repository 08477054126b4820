"""Forecast daily ordered revenue per customer state."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import daily_revenue_by_state
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.operators.star import StarSchema
from tillhouse.runtime import materialize

# Pseudo-count of average orders added to each estimate to stabilise it when history is sparse.
_PRIOR_ORDERS = 100


class HalfLives(NamedTuple):
    """Decay half-lives in weeks for a state's level, for trend and weekly seasonality, and for order value."""

    level: float = 4
    pattern: float = 13
    value: float = 26


def forecast_revenue(
    star: StarSchema,
    start_date: date,
    horizon_days: int = 28,
    half_lives: HalfLives = HalfLives(),
    outlier_ratio: float = 8,
) -> DataFrame:
    """Forecast each state's daily revenue from ``start_date``, training only on the history before it.

    Revenue is forecast as order count times order value, since order counts are far less noisy than
    summed prices. The recent order level and order value are estimated per state. Trend and weekly
    seasonality are pooled across states. ``actual_revenue`` is included for comparison.

    Args:
        star: The star schema.
        start_date: The first day to forecast.
        horizon_days: The number of days to forecast.
        half_lives: Half-lives of the time decay. Decay is applied per week, so all weekdays have equal weight.
        outlier_ratio: A day above this multiple of its state's median, such as one with a bulk
            order, is down-weighted by the square of the factor by which it exceeds that threshold.
    """
    daily_df = materialize(daily_revenue_by_state(star.order_totals(), star))
    history_df = _with_outlier_weights(
        daily_df.filter(F.col("date") < start_date), outlier_ratio
    )
    history_df = history_df.withColumn(
        "week", F.floor((F.datediff(F.lit(start_date), "date") - 1) / 7)
    )

    def decayed_sum(value: Column, half_life: float) -> Column:
        return F.zeroifnull(F.sum(value * F.pow(0.5, F.col("week") / half_life)))

    weighted_orders = F.col("order_count") * F.col("count_trust")
    decayed_orders = decayed_sum(
        weighted_orders * F.col("value_trust"), half_lives.value
    )
    decayed_revenue = decayed_sum(
        weighted_orders * F.col("value_trust") * F.col("order_value"), half_lives.value
    )
    oldest_week, total_orders, total_revenue, recent_orders, *weekday_orders = (
        history_df.agg(
            F.zeroifnull(F.max("week")),
            decayed_orders,
            decayed_revenue,
            decayed_sum(weighted_orders, half_lives.level),
            *(
                decayed_sum(
                    F.when(F.weekday("date") == day, weighted_orders),
                    half_lives.pattern,
                )
                for day in range(7)
            ),
        ).first()
    )

    level_days, level_age = _total_weight_and_mean_age(
        oldest_week + 1, half_lives.level
    )
    pattern_days, pattern_age = _total_weight_and_mean_age(
        oldest_week + 1, half_lives.pattern
    )
    growth_ratio = (recent_orders + _PRIOR_ORDERS) / (
        sum(weekday_orders) * level_days / pattern_days + _PRIOR_ORDERS
    )
    daily_growth = growth_ratio ** (1 / max(pattern_age - level_age, horizon_days))
    seasonality = [
        (7 * count + _PRIOR_ORDERS) / (sum(weekday_orders) + _PRIOR_ORDERS)
        for count in weekday_orders
    ]

    effective_days = level_days - decayed_sum(
        1 - F.col("count_trust"), half_lives.level
    )
    state_estimates_df = history_df.groupBy("customer_state").agg(
        (decayed_sum(weighted_orders, half_lives.level) / effective_days).alias(
            "level"
        ),
        (
            (decayed_revenue + _PRIOR_ORDERS * total_revenue / (total_orders or 1))
            / (decayed_orders + _PRIOR_ORDERS)
        ).alias("value"),
    )
    growth = F.pow(daily_growth, F.col("ahead") + level_age)
    return (
        state_estimates_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("date", F.date_add(F.lit(start_date), "ahead"))
        .join(daily_df, ["customer_state", "date"], "left")
        .select(
            "customer_state",
            "date",
            F.zeroifnull("revenue").cast(MONEY_TOTAL_TYPE).alias("actual_revenue"),
            (
                F.col("level")
                * growth
                * F.get(F.lit(seasonality), F.weekday("date"))
                * F.col("value")
            ).alias("forecast_revenue"),
        )
    )


def _total_weight_and_mean_age(num_weeks: int, half_life: float) -> tuple[float, float]:
    """Return the total decay weight and mean age in days over ``num_weeks``, including days without orders."""
    weights = [0.5 ** (week / half_life) for week in range(num_weeks)]
    return 7 * sum(weights), sum(
        (7 * week + 4) * weight for week, weight in enumerate(weights)
    ) / sum(weights)


def _with_outlier_weights(daily_df: DataFrame, outlier_ratio: float) -> DataFrame:
    """Add each day's ``order_value`` and weights, capped at 1, that discount outlying counts and values."""

    def outlier_weight(metric: Column) -> Column:
        median = F.percentile_approx(F.when(metric > 0, metric), 0.5).over(
            Window.partitionBy("customer_state")
        )
        return F.least(
            F.pow(F.try_divide(outlier_ratio * median, metric), 2), F.lit(1.0)
        )

    order_value = F.col("revenue").cast("double") / F.col("order_count")
    return daily_df.withColumns(
        {
            "order_value": order_value,
            "count_trust": outlier_weight(F.col("order_count")),
            "value_trust": outlier_weight(order_value),
        }
    )
