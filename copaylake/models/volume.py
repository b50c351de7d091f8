"""Forecast quote volume for capacity planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.sources.schemas import QUOTES
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feed

FORECAST_START = "2026-03-01"

# Half-life of the exponential weights used to estimate the weekly level.
_HALF_LIFE_WEEKS = 8
# Quote count at which a plan type's own weekly seasonality has the same weight as the pooled seasonality.
_SEASONALITY_PRIOR = 2000


def forecast_volume(
    quotes: DataFrame, start: str = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily counts of distinct quotes per plan type, for ``days`` days from ``start``.

    The forecast is the plan type's weekly level times the weekday's share of weekly volume. The level is
    an exponentially weighted mean of the weeks before ``start``, including weeks with no quotes. Weekday
    shares of low-volume plan types are shrunk towards the shares pooled across all plan types.
    """
    plan_type_col = "patient_plan_type"
    start_date = F.lit(start).cast("date")
    valid_quotes = quotes.filter(
        not_null(plan_type_col, "response_timestamp_utc")
    ).distinct()
    daily_groups = valid_quotes.groupBy(
        plan_type_col, utc_date("response_timestamp_utc").alias("forecast_date")
    )
    daily_volumes = materialize(
        daily_groups.agg(F.count("*").alias("actual_cnt")), "volumes"
    )

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weeks_ago = F.floor((F.datediff(start_date, "forecast_date") - 1) / 7)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    weekday = F.weekday("forecast_date")
    volume = F.col("actual_cnt")
    history = (
        daily_volumes.filter(F.col("forecast_date") < start_date)
        .groupBy(plan_type_col)
        .agg(
            (F.sum(volume * F.pow(decay, weeks_ago)) / total_weight).alias("level"),
            F.sum(volume).alias("quotes"),
            F.array(
                *(
                    F.sum(F.when(weekday == day, volume).otherwise(0))
                    for day in range(7)
                )
            ).alias("week"),
        )
    )

    weekday_cnt = F.get("week", weekday)
    date_window = Window.partitionBy("forecast_date")
    pooled_share = F.sum(weekday_cnt).over(date_window) / F.sum("quotes").over(
        date_window
    )
    smoothed_share = (weekday_cnt + _SEASONALITY_PRIOR * pooled_share) / (
        F.col("quotes") + _SEASONALITY_PRIOR
    )
    horizon = F.sequence(start_date, F.date_add(start_date, days - 1))
    return (
        history.withColumn("forecast_date", F.explode(horizon))
        .withColumn("forecast_cnt", F.col("level") * smoothed_share)
        .join(daily_volumes, [plan_type_col, "forecast_date"], "left")
        .select(
            plan_type_col,
            "forecast_date",
            F.coalesce(volume, F.lit(0)).alias("actual_cnt"),
            "forecast_cnt",
        )
    )


def daily_quote_volume_forecast(
    spark: SparkSession, data_dir: str, start: str = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily quote volume per plan type, alongside actuals."""
    return forecast_volume(read_feed(spark, data_dir, QUOTES), start)
