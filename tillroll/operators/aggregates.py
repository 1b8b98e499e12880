"""The two core aggregates: total amount per method, and payment count per method and window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, period_start, shift_timestamp

WINDOW_KEY = ("payment_method", "window_start")
COUNT_COLUMNS = (*WINDOW_KEY, "window_end", "tx_count")


def method_totals(
    payments: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Sum amounts per method without rounding, adding ``previous_totals`` if given."""
    amounts = payments.select("payment_method", F.col("amount").alias("total_amount"))
    if previous_totals is not None:
        amounts = amounts.unionByName(previous_totals)
    return amounts.groupBy("payment_method").agg(
        F.sum("total_amount").alias("total_amount")
    )


def window_counts(
    payments: DataFrame, duration: timedelta = MINUTE, time_col: str = "record_ts"
) -> DataFrame:
    """Count payments per method and tumbling window of ``time_col``. Empty windows are omitted."""
    return (
        payments.groupBy(
            "payment_method", period_start(time_col, duration).alias("window_start")
        )
        .agg(F.count("*").alias("tx_count"))
        .withColumn("window_end", shift_timestamp("window_start", duration))
        .select(*COUNT_COLUMNS)
    )


def add_stored_totals(
    increments: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Return ``increments`` with the ``stored`` values for each key added to its ``metrics``."""
    if stored is None:
        return increments
    previous = stored.select(*keys, F.struct(*metrics).alias("_earlier"))
    sums = {name: F.col(name) + F.nvl(f"_earlier.{name}", F.lit(0)) for name in metrics}
    return (
        increments.join(previous, list(keys), "left")
        .withColumns(sums)
        .select(*increments.columns)
    )
