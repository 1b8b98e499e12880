"""Batch evaluation of calls to the two lookup endpoints.

Each call has a ``payment_method`` and a ``requested_at``, which is treated as the current time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import (
    MINUTE,
    format_iso_timestamp,
    period_start,
    timestamp_sequence,
    shift_timestamp,
)
from tillroll.operators.aggregates import WINDOW_KEY
from tillroll.operators.joins import join_lookup

# Lookup endpoint names, and the lookback period of the count endpoint.
TOTAL_AMOUNT_ENDPOINT = "total-amount"
TX_COUNT = "tx-count"
LOOK_BACK = timedelta(minutes=10)


def get_endpoint_calls(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return deduplicated calls to the endpoint, with the method upper-cased but not trimmed."""
    method = F.upper("requested_method").alias("payment_method")
    return (
        requests.filter(F.col("endpoint") == endpoint)
        .select("request_id", "requested_at", method)
        .distinct()
    )


def lookup_totals(calls: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``total_amount``, defaulting to 0 for methods missing from ``totals``."""
    # Safe to broadcast: one row per method.
    joined = calls.join(F.broadcast(totals), "payment_method", "left")
    return joined.select(
        *calls.columns, F.nvl("total_amount", F.lit(0.0)).alias("total_amount")
    )


def lookup_counts(
    calls: DataFrame, counts: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Add ``windows``: a map from ISO start time to count, oldest first, omitting empty minutes.

    The map covers minutes starting between ``look_back`` before the call and the call, inclusive.
    Calls in the same minute share one small array, so a hot minute is aggregated only once.
    """
    minute_key = ["payment_method", "_minute"]
    bucketed_calls = calls.withColumn("_minute", period_start("requested_at", MINUTE))
    window_starts = timestamp_sequence("_minute", look_back // MINUTE + 1, -MINUTE)
    candidates = (
        bucketed_calls.select(*minute_key)
        .distinct()
        .withColumn("window_start", F.explode(window_starts))
        .join(filter_minute_rows(counts), list(WINDOW_KEY))
        .groupBy(*minute_key)
        .agg(sorted_windows().alias("_windows"))
    )
    cutoff = shift_timestamp("requested_at", -look_back)
    in_range = F.filter(
        F.nvl("_windows", F.array()), lambda row: row.window_start >= cutoff
    )
    return join_lookup(bucketed_calls, candidates, minute_key).select(
        *calls.columns, window_map(in_range).alias("windows")
    )


def sorted_windows() -> Column:
    """Aggregate a group's windows into an array sorted by time. Groups must be small."""
    return F.sort_array(F.collect_list(F.struct("window_start", "tx_count")))


def window_map(windows: Column) -> Column:
    """Convert an array of windows to a map from ISO start time to count, preserving order."""
    return F.map_from_entries(
        F.transform(
            windows,
            lambda row: F.struct(format_iso_timestamp(row.window_start), row.tx_count),
        )
    )


def filter_minute_rows(counts: DataFrame) -> DataFrame:
    """Return the minute-level counts, excluding those that retention has rolled up into hours."""
    return counts.filter(F.col("window_end") == shift_timestamp("window_start", MINUTE))
