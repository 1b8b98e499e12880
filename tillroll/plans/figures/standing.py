"""The application's metrics, computed over the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import format_iso_timestamp, shift_timestamp
from tillroll.operators.aggregates import method_totals, window_counts
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.lookups import LOOK_BACK
from tillroll.operators.routing import accepted
from tillroll.operators.temporal import get_time_bounds
from tillroll.operators.updates import add_running_metrics
from tillroll.sources import inputs


def total_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total accepted amount per payment method."""
    return method_totals(accepted(inputs.archive(spark, data_dir)))


def count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted payments per method and minute, including late arrivals."""
    return window_counts(accepted(inputs.archive(spark, data_dir)))


def on_time_count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted payments per method and minute with no grace period, like the application."""
    return on_time_counts(accepted(inputs.archive(spark, data_dir)))


def running_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method's running total and per-minute count after each accepted payment.

    A late payment updates the total but not the window count, so its ``tx_count`` is null.
    """
    return add_running_metrics(accepted(inputs.archive(spark, data_dir))).select(
        "payment_method", "seq", "amount", "total_amount", "window_start", "tx_count"
    )


def latest_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard counts per method and minute for the 10 minutes up to the latest payment."""
    payments = accepted(inputs.archive(spark, data_dir))
    _, latest_ts = get_time_bounds(payments, "record_ts")
    cutoff_ts = shift_timestamp(latest_ts, -LOOK_BACK)
    # Only records in later windows can make a payment late, so skip those before the cutoff.
    counts = on_time_counts(payments.filter(F.col("record_ts") >= cutoff_ts))
    return counts.filter(F.col("window_start") >= cutoff_ts).select(
        "payment_method",
        format_iso_timestamp("window_start").alias("window_start_iso"),
        "tx_count",
    )
