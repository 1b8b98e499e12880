"""Impact of late data, grace periods and time semantics on the per-minute counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, period_start, shift_timestamp
from tillroll.operators.aggregates import WINDOW_KEY
from tillroll.operators.lateness import mark_late, with_clock
from tillroll.operators.routing import accepted
from tillroll.sources import inputs

GRACE_SECONDS = (0, 5, 30, 60, 300, 3600, 86400)


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late accepted payments, which appear in totals and sinks but not in window counts."""
    window_end = shift_timestamp(period_start("record_ts", MINUTE), MINUTE).alias(
        "window_end"
    )
    return (
        with_clock(accepted(inputs.archive(spark, data_dir)))
        .select(
            "payment_method",
            "seq",
            "transaction_id",
            "amount",
            "record_ts",
            window_end,
            "clock_ts",
        )
        .filter(F.col("window_end") <= F.col("clock_ts"))
    )


def grace_period_tradeoff(
    spark: SparkSession, data_dir: str, grace_seconds: Sequence[int] = GRACE_SECONDS
) -> DataFrame:
    """Report how many accepted payments the window counts would drop under each grace period."""
    grace_periods = {
        str(seconds): timedelta(seconds=seconds) for seconds in grace_seconds
    }
    return (
        mark_late(accepted(inputs.archive(spark, data_dir)), grace_periods)
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("accepted"),
            *(F.count_if(name).alias(name) for name in grace_periods)
        )
        .unpivot(
            ["payment_method", "accepted"],
            list(grace_periods),
            "grace_seconds",
            "dropped",
        )
        .select(
            "payment_method",
            F.col("grace_seconds").cast("int"),
            "accepted",
            "dropped",
            (F.col("dropped") / F.col("accepted")).alias("dropped_share"),
        )
    )


def shared_clock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time counts per minute under per-method and shared stream time.

    A consumer that reads both methods from one partition has a shared stream time, so a payment of
    either method also closes the other's window. This shows how many more payments that would drop.
    """
    payments = accepted(inputs.archive(spark, data_dir))
    on_time = mark_late(payments).filter(~F.col("is_late")).drop("is_late")
    return (
        mark_late(on_time, clock_per=(), clock_setters=payments)
        .groupBy(
            "payment_method", period_start("record_ts", MINUTE).alias("window_start")
        )
        .agg(
            F.count("*").alias("by_own_clock"),
            F.count_if(~F.col("is_late")).alias("by_shared_clock"),
        )
    )


def record_vs_payload_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted payments per minute by record time, by payload time, and where both agree."""
    record_window, payload_window = (
        period_start(name, MINUTE) for name in ("record_ts", "payment_ts")
    )
    window_start = F.col("window_start")
    return (
        accepted(inputs.archive(spark, data_dir))
        .withColumn(
            "window_start",
            F.explode(F.array(record_window, F.nullif(payload_window, record_window))),
        )
        .filter(window_start.isNotNull())
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count_if(window_start == record_window).alias("by_record_time"),
            F.count_if(window_start == payload_window).alias("by_payload_time"),
            F.count_if(record_window == payload_window).alias("by_both"),
        )
    )
