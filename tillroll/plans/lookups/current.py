"""Lookups against the stored totals and counts tables.

Reading a table that has never been written raises `TableNotReady`, so missing data is not
mistaken for 0.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import shift_timestamp
from tillroll.operators.aggregates import method_totals
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.lookups import (
    LOOK_BACK,
    TOTAL_AMOUNT_ENDPOINT,
    TX_COUNT,
    lookup_counts,
    lookup_totals,
    get_endpoint_calls,
    filter_minute_rows,
    sorted_windows,
    window_map,
)
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.sources.outputs import counts_table
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder


def total_amount(totals: Table, method: str) -> DataFrame:
    """Return one row with ``method`` and ``totalAmount``. The method is case-insensitive."""
    method_name = F.upper(F.lit(method))
    return (
        totals.read()
        .filter(F.col("payment_method") == method_name)
        .agg(
            method_name.alias("method"),
            F.nvl(F.sum("total_amount"), F.lit(0.0)).alias("totalAmount"),
        )
    )


def tx_count(
    counts: Table,
    method: str,
    now: datetime | None = None,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Return one row with ``method`` and its recent per-minute counts in ``windows``.

    The look-back period ends at ``now``, which defaults to the current time.
    """
    method_name = F.upper(F.lit(method))
    end_ts = F.lit(now) if now else F.current_timestamp()
    return (
        filter_minute_rows(counts.read())
        .filter(F.col("payment_method") == method_name)
        .filter(
            F.col("window_start").between(shift_timestamp(end_ts, -look_back), end_ts)
        )
        .agg(method_name.alias("method"), window_map(sorted_windows()).alias("windows"))
    )


def total_amount_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's totals, and answer every logged total-amount call from them."""
    totals = Table(spark, run_folder(spark, "totals"))
    totals.replace(method_totals(accepted(inputs.archive(spark, data_dir))))
    requests = get_endpoint_calls(
        inputs.lookup_requests(spark, data_dir), TOTAL_AMOUNT_ENDPOINT
    )
    return lookup_totals(requests, totals.read()).drop("requested_at")


def recent_counts_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's per-minute counts and return a JSON result per logged count request."""
    counts = counts_table(spark, run_folder(spark, "counts"))
    counts.replace(on_time_counts(accepted(inputs.archive(spark, data_dir))))
    requests = get_endpoint_calls(inputs.lookup_requests(spark, data_dir), TX_COUNT)
    return lookup_counts(requests, counts.read()).select(
        "request_id", "payment_method", F.to_json("windows").alias("windows_json")
    )
