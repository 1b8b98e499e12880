"""Time series of payment volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, sum_where
from tillroll.functions.status import is_accepted, is_declined
from tillroll.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    timestamp_sequence,
    utc_midnight,
    utc_month,
)
from tillroll.operators.aggregates import WINDOW_KEY, window_counts
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.workspace import materialise

ALL_METHODS = "ALL"


def payment_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, declines, accepted amount and distinct payers by hour, day and month.

    Each period has one row per method, plus an ``ALL`` row that deduplicates payers across
    methods. Payer counts are exact, and amounts are rounded to cents.
    """
    payer = F.when(is_accepted(), F.col("user_id")).alias("payer")
    hourly = (
        inputs.archive(spark, data_dir)
        .groupBy("payment_method", period_start("record_ts", HOUR).alias("hour"), payer)
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_declined()).alias("declined"),
            sum_where(is_accepted(), round_to_cents()).alias("accepted_amount"),
        )
    )

    # Counting a payer only in their first active hour of a period turns all six distinct counts
    # into plain sums. The windows run over a payer's hourly aggregates, not individual payments.
    def get_previous_active_hour(*keys: str) -> Column:
        return F.lag("hour").over(Window.partitionBy(*keys).orderBy("hour"))

    scopes = F.create_map(
        "payment_method", "by_this_method", F.lit(ALL_METHODS), "by_any_method"
    )
    periods = F.map_from_arrays(
        F.lit(["hour", "day", "month"]),
        F.array("hour", period_start("hour", DAY), utc_midnight(utc_month("hour"))),
    )
    is_first_in_period = F.coalesce(
        F.col("paid_before") < F.col("period_start"), F.lit(True)
    )
    return (
        hourly.withColumn("by_any_method", get_previous_active_hour("payer"))
        .withColumn(
            "by_this_method", get_previous_active_hour("payer", "payment_method")
        )
        .select("*", F.explode(scopes).alias("scope", "paid_before"))
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", F.col("scope").alias("payment_method"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payments", "declined", "accepted_amount")
            ),
            F.count_if(F.col("payer").isNotNull() & is_first_in_period).alias("payers"),
        )
    )


def minute_series_filled(
    spark: SparkSession, data_dir: str, trailing: int = 10
) -> DataFrame:
    """Return zero-filled accepted counts and trailing sums by minute on a method's active days."""
    counts = materialise(window_counts(accepted(inputs.archive(spark, data_dir))))
    minutes_of_day = timestamp_sequence("day", DAY // MINUTE, MINUTE)
    time_spine = (
        counts.select("payment_method", period_start("window_start", DAY).alias("day"))
        .distinct()
        .select("payment_method", F.explode(minutes_of_day).alias("window_start"))
    )
    affected_minutes = F.posexplode(
        timestamp_sequence("window_start", trailing, MINUTE)
    )
    trailing_sums = (
        counts.select(
            "payment_method", "tx_count", affected_minutes.alias("age", "window_start")
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            sum_where(F.col("age") == 0, F.col("tx_count")).alias("tx_count"),
            F.sum("tx_count").alias("trailing_count"),
        )
    )
    return time_spine.join(trailing_sums, list(WINDOW_KEY), "left").fillna(0)
