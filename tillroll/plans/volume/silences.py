"""Detect gaps in a method's traffic. A gap while the other method is active suggests an outage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, period_index, shift_timestamp
from tillroll.operators.joins import Lookup
from tillroll.schemas import CARD, GPAY
from tillroll.sources import inputs

_GAP_KEY = ("payment_method", "gap_start", "gap_end")


def method_silence_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find long gaps between a method's payments and count the other method's payments in each."""
    record_ts = F.col("record_ts")
    period = period_index("record_ts", longer_than)
    payments = inputs.archive(spark, data_dir).withColumn("period", period)
    boundary_periods = F.array(
        *(period_index(bound, longer_than) for bound in ("gap_start", "gap_end"))
    )
    # A payment joins to at most two gaps: one starting in its period and one ending in it.
    gaps = Lookup.of(
        _find_gaps(payments, longer_than).withColumn(
            "period", F.explode(boundary_periods)
        )
    )
    other_payments = payments.select(_other_method(), "period", record_ts)
    boundary_payments = gaps.join(
        other_payments, ["payment_method", "period"], "inner"
    ).filter((record_ts > F.col("gap_start")) & (record_ts < F.col("gap_end")))
    return (
        boundary_payments.unionByName(gaps.rows, allowMissingColumns=True)
        .groupBy(*_GAP_KEY)
        .agg(
            (F.max("wholly_inside") + F.count(record_ts)).alias("other_method_payments")
        )
    )


def _find_gaps(payments: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find gaps; ``wholly_inside`` counts the other method's payments in fully covered periods.

    Payments are bucketed into periods of length ``longer_than``. No gap fits within one period,
    so only each period's first and last timestamps are needed.
    """

    def build_method_stats(method: str) -> Column:
        method_ts = F.when(F.col("payment_method") == method, F.col("record_ts"))
        return F.struct(
            F.lit(method).alias("payment_method"),
            F.min(method_ts).alias("gap_end"),
            F.max(method_ts).alias("last_ts"),
            F.count_if(method_ts.isNull()).alias("others"),
        )

    # Each window partition has one row per period, so it scales with time range, not traffic.
    method_window = Window.partitionBy("payment_method").orderBy("period")
    cumulative_others = F.col("others_so_far")
    return (
        payments.groupBy("period")
        .agg(
            F.array(build_method_stats(CARD), build_method_stats(GPAY)).alias("methods")
        )
        .select("period", F.inline("methods"))
        .withColumn("others_so_far", F.sum("others").over(method_window))
        .filter(F.col("gap_end").isNotNull())
        .withColumn("gap_start", F.lag("last_ts").over(method_window))
        .withColumn(
            "wholly_inside",
            cumulative_others
            - F.col("others")
            - F.lag(cumulative_others).over(method_window),
        )
        .filter(F.col("gap_end") > shift_timestamp("gap_start", longer_than))
        .select(*_GAP_KEY, "wholly_inside")
    )


def _other_method() -> Column:
    return (
        F.when(F.col("payment_method") == CARD, GPAY)
        .otherwise(CARD)
        .alias("payment_method")
    )
