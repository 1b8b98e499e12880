"""Exact, per-record late data detection for tumbling windows.

Each payment method has an event-time clock: the maximum record time among the payments received so
far. A window closes when the clock reaches its end plus the grace period, and any payment that
arrives for it afterwards is late. Spark's watermark cannot express this because it is shared by
all keys and only advances between batches.

All functions expect accepted payments, because declined payments never advance the clock.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import (
    MINUTE,
    to_micros,
    micros_since_period_start,
    period_index,
)
from tillroll.operators.aggregates import COUNT_COLUMNS, window_counts
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordered import max_before, scan

NO_GRACE = timedelta(0)


def mark_late(
    payments: DataFrame,
    grace_periods: Mapping[str, timedelta] | None = None,
    *,
    length: timedelta = MINUTE,
    clock_per: Sequence[str] = ("payment_method",),
    clock_setters: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean late flag per named grace period; defaults to ``is_late`` with no grace.

    The payments are not sorted or shuffled. A single aggregation finds the ``seq`` at which each
    window closed, and each payment's ``seq`` is compared with it.

    Args:
        length: the window duration.
        clock_per: the columns to track a separate clock by; empty for a single global clock.
        clock_setters: the rows that advance the clock; defaults to all of ``payments``.
    """
    grace_periods = grace_periods or {"is_late": NO_GRACE}
    clock_events = payments if clock_setters is None else clock_setters
    close_seqs = _get_window_close_seqs(clock_events, grace_periods, length, clock_per)
    windowed = payments.withColumn("_window", period_index("record_ts", length))
    late_flags = {
        name: F.coalesce(F.col("seq") > F.col(name), F.lit(False))
        for name in grace_periods
    }
    joined = join_lookup(windowed, close_seqs, [*clock_per, "_window"])
    return joined.withColumns(late_flags).drop("_window")


def on_time_counts(
    payments: DataFrame,
    prior_counts: DataFrame | None = None,
    length: timedelta = MINUTE,
    clock_per: Sequence[str] = ("payment_method",),
) -> DataFrame:
    """Count payments per method and window, excluding late arrivals.

    If ``prior_counts`` holds the counts of all earlier arrivals, return the updated count of each
    window that changes. A method's latest window in ``prior_counts`` acts as its clock and is the
    only one still open.

    Args:
        clock_per: see `mark_late`; applies within ``payments``.
    """
    flagged = mark_late(payments, length=length, clock_per=clock_per)
    counts = window_counts(flagged.filter(~F.col("is_late")), length)
    if prior_counts is None:
        return counts
    open_windows = prior_counts.groupBy("payment_method").agg(
        F.max("window_start").alias("open_start"),
        F.max_by("tx_count", "window_start").alias("open_count"),
    )
    start = F.col("window_start")
    open_start = F.col("open_start")
    count_offset = F.when(start == open_start, F.col("open_count")).otherwise(0)
    # Safe to broadcast: one row per method.
    return (
        counts.join(F.broadcast(open_windows), "payment_method", "left")
        .filter(open_start.isNull() | (start >= open_start))
        .withColumn("tx_count", F.col("tx_count") + count_offset)
        .select(*COUNT_COLUMNS)
    )


def with_clock(payments: DataFrame) -> DataFrame:
    """Add ``clock_ts``: the method's clock when the payment arrived, null for its first payment."""
    return scan(
        payments, ["payment_method"], ["seq"], clock_ts=max_before(F.col("record_ts"))
    )


def _get_window_close_seqs(
    payments: DataFrame,
    grace_periods: Mapping[str, timedelta],
    length: timedelta,
    clock_per: Sequence[str],
) -> DataFrame:
    """Return the ``seq`` that closes each window, per clock and grace period.

    This is the first ``seq`` with a record time at or after the window end plus the grace period.
    """
    offsets = {0, *(to_micros(grace % length) for grace in grace_periods.values())}
    elapsed_micros = micros_since_period_start("record_ts", length)
    windows = payments.groupBy(
        *clock_per, period_index("record_ts", length).alias("_window")
    ).agg(
        *(
            F.min(F.when(elapsed_micros >= offset, F.col("seq"))).alias(
                f"from_{offset}"
            )
            for offset in offsets
        )
    )

    # This sorts one row per window, so it scales with the time range, not the payment volume.
    newest_first = Window.partitionBy(*clock_per).orderBy(F.desc("_window"))

    def get_first_seq(windows_ahead: int, offset: int) -> Column:
        frame = newest_first.rangeBetween(Window.unboundedPreceding, -windows_ahead)
        return F.min(f"from_{offset}").over(frame)

    def get_close_seq(grace: timedelta) -> Column:
        windows_ahead = 1 + grace // length
        offset = to_micros(grace % length)
        if not offset:
            return get_first_seq(windows_ahead, 0)
        return F.least(
            get_first_seq(windows_ahead, offset), get_first_seq(windows_ahead + 1, 0)
        )

    close_seqs = (
        get_close_seq(grace).alias(name) for name, grace in grace_periods.items()
    )
    return windows.select(*clock_per, "_window", *close_seqs)
