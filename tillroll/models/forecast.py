"""Next-day forecast of accepted payments per hour, for capacity planning and outage detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import (
    DAY,
    HOUR,
    to_micros,
    period_start,
    timestamp_sequence,
    utc_hour,
)
from tillroll.operators.aggregates import WINDOW_KEY, window_counts
from tillroll.operators.routing import accepted
from tillroll.operators.temporal import get_time_bounds
from tillroll.sources import inputs
from tillroll.workspace import materialise


def forecast_latest_day(payments: DataFrame, trim_fraction: float = 0.2) -> DataFrame:
    """Forecast each hour of the latest day from the earlier days, alongside its actual count.

    The forecast is that hour's trimmed mean over the method's earlier active days. Dropping the
    top and bottom ``trim_fraction`` keeps past spikes and outages from skewing the forecast.
    """
    hourly_counts = materialise(window_counts(payments, HOUR))
    _, latest_hour = get_time_bounds(hourly_counts, "window_start")
    holdout_start = period_start(latest_hour, DAY)

    training_days = (
        hourly_counts.filter(F.col("window_start") < holdout_start)
        .select("payment_method", period_start("window_start", DAY).alias("day"))
        .distinct()
    )
    history = (
        training_days.withColumn(
            "window_start", F.explode(timestamp_sequence("day", DAY // HOUR, HOUR))
        )
        .join(hourly_counts, list(WINDOW_KEY), "left")
        .fillna({"tx_count": 0})
        .withColumn("hour", utc_hour("window_start"))
    )
    # Window partitions stay small: each has one row per day.
    window = Window.partitionBy("payment_method", "hour")
    rank = F.row_number().over(window.orderBy("tx_count"))
    num_days = F.count("*").over(window)
    trim_count = F.floor(num_days * trim_fraction)
    hour_start = F.timestamp_micros(
        F.unix_micros(holdout_start) + F.col("hour") * to_micros(HOUR)
    )
    return (
        history.withColumn(
            "is_typical", rank.between(trim_count + 1, num_days - trim_count)
        )
        .filter("is_typical")
        .groupBy("payment_method", hour_start.alias("window_start"))
        .agg(F.avg("tx_count").alias("forecast_count"))
        .join(hourly_counts, list(WINDOW_KEY), "left")
        .select(
            "payment_method",
            F.col("window_start").alias("hour_start"),
            F.nvl("tx_count", F.lit(0)).alias("actual_count"),
            "forecast_count",
        )
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the archive's latest day, and forecast its accepted payments."""
    return forecast_latest_day(accepted(inputs.archive(spark, data_dir)))
