"""Daily spend forecasts per region, based on a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import total
from ordermill.operators.spend import filter_valid_purchases
from ordermill.schemas import TOTAL

# The slope of a short history is mostly noise, so apply a ridge penalty equivalent to this many flat days.
_SHRINKAGE_DAYS = 8 * 7


def forecast_spend(
    history: DataFrame, start: date, horizon_days: int = 28, half_life_days: float = 120
) -> DataFrame:
    """Return forecast and actual spend for `horizon_days` days from `start`, fitted on all earlier purchases.

    The forecast is the region's linear trend times a weekday factor. The trend is a ridge regression
    over every day since the region's first purchase, with weights that decay exponentially with a
    half-life of `half_life_days`. Weekday factors are pooled across regions, which keeps them stable
    even for small regions.
    """
    day = F.col("day")
    sales = (
        filter_valid_purchases(history)
        .withColumn("day", F.datediff("order_day", F.lit(start)))
        .filter(F.isnotnull("cust_region") & (day < horizon_days))
        .groupBy("cust_region", "day")
        .agg(total("amount").alias("amount"))
    )
    model = _fit_trend_and_seasonality(
        _compute_weekday_sums(sales.filter(day < 0), 0.5 ** (1 / half_life_days))
    )
    forecast_day = F.explode(F.sequence("weekday", F.lit(horizon_days - 1), F.lit(7)))
    trend = F.greatest(F.col("level") - F.col("slope") * day, F.lit(0.0))
    return (
        model.filter(F.col("weekday") < horizon_days)
        .withColumn("day", forecast_day)
        .join(sales, ["cust_region", "day"], "left")
        .select(
            "cust_region",
            F.date_add(F.lit(start), day).alias("order_day"),
            F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("actual_amount"),
            (trend * F.col("factor")).alias("forecast_amount"),
        )
    )


def _compute_calendar_sums(
    min_age: Column, max_age: Column, decay: float
) -> dict[str, Column]:
    """Sum weight, weight * age and weight * age^2 from `min_age` to `max_age` in steps of seven days.

    Uses closed-form geometric series, so days without sales never need to be materialized as rows.
    """
    ratio = decay**7
    weeks = (F.floor((max_age - min_age) / 7) + 1).cast("double")
    tail_weight = F.pow(ratio, weeks)
    geometric_sum = (1 - tail_weight) / (1 - ratio)
    linear_sum = (ratio * geometric_sum - weeks * tail_weight) / (1 - ratio)
    quadratic_sum = (
        ratio * (2 * linear_sum + geometric_sum) - weeks**2 * tail_weight
    ) / (1 - ratio)
    first_weight = F.pow(decay, min_age)
    return {
        "weight": first_weight * geometric_sum,
        "age": first_weight * (min_age * geometric_sum + 7 * linear_sum),
        "age_squared": first_weight
        * (min_age**2 * geometric_sum + 14 * min_age * linear_sum + 49 * quadratic_sum),
    }


def _compute_weekday_sums(past_sales: DataFrame, decay: float) -> DataFrame:
    """Compute the weighted regression sums per region and `weekday` (relative to the forecast start)."""
    age = -F.col("day")
    weighted_spend = F.pow(decay, age) * F.col("amount").cast("double")

    def aggregate_weekday(weekday: int) -> Column:
        spend = F.when(F.pmod("day", F.lit(7)) == weekday, weighted_spend).otherwise(
            0.0
        )
        return F.struct(
            F.sum(spend).alias("spend"), F.sum(spend * age).alias("aged_spend")
        )

    region_sums = past_sales.groupBy("cust_region").agg(
        F.max(age).alias("oldest"),
        F.array(*map(aggregate_weekday, range(7))).alias("sums"),
    )
    weekday_sums = region_sums.select(
        "cust_region", "oldest", F.posexplode("sums").alias("weekday", "sums")
    )
    calendar_sums = _compute_calendar_sums(7 - F.col("weekday"), F.col("oldest"), decay)
    return weekday_sums.withColumns(calendar_sums).select(
        "cust_region", "weekday", "sums.*", *calendar_sums
    )


def _fit_trend_and_seasonality(weekday_sums: DataFrame) -> DataFrame:
    """Fit each region's `level` at the forecast start and `slope` over age, and each weekday's `factor`."""
    weight, age, age_squared, spend, aged_spend = (
        F.sum(name).over(Window.partitionBy("cust_region"))
        for name in ("weight", "age", "age_squared", "spend", "aged_spend")
    )
    slope = (aged_spend - age * spend / weight) / (
        age_squared - age**2 / weight + _SHRINKAGE_DAYS**3 / 12
    )
    fitted = weekday_sums.withColumns(
        {"slope": slope, "level": (spend - slope * age) / weight}
    )
    trend_spend = F.col("level") * F.col("weight") + F.col("slope") * F.col("age")
    factor = F.when(
        F.sum(trend_spend) > 0, F.sum("spend") / F.sum(trend_spend)
    ).otherwise(1.0)
    return fitted.join(fitted.groupBy("weekday").agg(factor.alias("factor")), "weekday")
