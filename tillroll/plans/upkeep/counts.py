"""Repair and retention of the counts table. Run these only from the table's single writer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import (
    DAY,
    HOUR,
    period_start,
    shift_timestamp,
    time_literal,
)
from tillroll.operators.aggregates import COUNT_COLUMNS, WINDOW_KEY, window_counts
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.sources.outputs import counts_table
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder

# Commit metadata keys: each method's latest minute window, the stream times used to expire
# windows to a history table, and the cutoff before which windows have been rolled up to hours.
OPEN_MINUTES = "open_minutes"
EXPIRES = "expires_by"
_HOURLY_BEFORE = "hourly_before"


def repair_counts(counts: Table, payments: DataFrame) -> None:
    """Correct undercounted windows from the accepted ``payments``, including late arrivals.

    Corrections are absolute counts rather than increments, so the repair is idempotent.
    """
    progress = counts.latest().progress
    if EXPIRES in progress:
        raise ValueError(
            f"A repair would bring back the minutes that have left {counts.path}"
        )
    cutoff = time_literal(progress.get(_HOURLY_BEFORE))
    expected = _roll_up_to_hours(window_counts(payments), cutoff)
    stored = counts.read().select(*WINDOW_KEY, F.col("tx_count").alias("stored"))
    is_undercounted = F.col("tx_count") > F.nvl("stored", F.lit(0))
    corrections = expected.join(stored, list(WINDOW_KEY), "left").filter(
        is_undercounted
    )
    counts.upsert(corrections.select(*COUNT_COLUMNS), progress={OPEN_MINUTES: None})


def roll_up_old_minutes(counts: Table, retention: timedelta = DAY) -> None:
    """Roll up minute windows starting more than ``retention`` before the latest hour into hours."""
    commit = counts.latest()
    stored = counts.read(commit)
    latest_hour = period_start(F.max("window_start"), HOUR)
    new_cutoff = F.unix_micros(
        period_start(shift_timestamp(latest_hour, -retention), HOUR)
    )
    (cutoff,) = stored.agg(
        F.greatest(new_cutoff, F.lit(commit.progress.get(_HOURLY_BEFORE)))
    ).first()
    if cutoff != commit.progress.get(_HOURLY_BEFORE):
        rolled_up = _roll_up_to_hours(stored, time_literal(cutoff))
        counts.replace(rolled_up, progress={**commit.progress, _HOURLY_BEFORE: cutoff})


def late_count_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and repair the archive's on-time counts, returning each count before and after."""
    payments = accepted(inputs.archive(spark, data_dir))
    counts = _build_counts_table(payments)
    before_repair = counts.read().select(
        *WINDOW_KEY, F.col("tx_count").alias("count_before")
    )
    repair_counts(counts, payments)

    count_before = F.col("count_before")
    action = (
        F.when(count_before.isNull(), "inserted")
        .when(F.col("tx_count") > count_before, "updated")
        .otherwise("kept")
    )
    return (
        counts.read()
        .join(before_repair, list(WINDOW_KEY), "left")
        .select(
            *WINDOW_KEY,
            F.nvl(count_before, F.lit(0)).alias("count_before"),
            "tx_count",
            action.alias("merge_action"),
        )
    )


def counts_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's on-time counts, retaining minute grain for the last day only."""
    counts = _build_counts_table(accepted(inputs.archive(spark, data_dir)))
    roll_up_old_minutes(counts)
    is_hour = F.col("window_end") == shift_timestamp("window_start", HOUR)
    grain = F.when(is_hour, "hour").otherwise("minute").alias("grain")
    return counts.read().select(*WINDOW_KEY, grain, "tx_count")


def _build_counts_table(payments: DataFrame) -> Table:
    spark = payments.sparkSession
    counts = counts_table(spark, run_folder(spark, "counts"))
    counts.replace(on_time_counts(payments))
    return counts


def _roll_up_to_hours(counts: DataFrame, cutoff: Column) -> DataFrame:
    start = F.col("window_start")
    end = F.col("window_end")
    is_expired = start < cutoff
    hour_start = period_start(start, HOUR)
    return counts.groupBy(
        "payment_method",
        F.when(is_expired, hour_start).otherwise(start).alias("window_start"),
        F.when(is_expired, shift_timestamp(hour_start, HOUR))
        .otherwise(end)
        .alias("window_end"),
    ).agg(F.sum("tx_count").alias("tx_count"))
