"""Deduplication and aggregation of a transaction's records into a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import FAILED, PENDING, SUCCESS

TRANSACTION_KEY = ("payment_method", "transaction_id")


def get_latest_records(
    payments: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] = ("record_ts", "seq"),
) -> DataFrame:
    """Return ``columns`` from each transaction's latest record by ``order_by``; nulls sort first.

    Also adds ``records_seen``. Using an aggregation combines the duplicates of a hot id before the
    shuffle, and also works on streaming DataFrames.
    """
    record = F.struct(*order_by, *(name for name in columns if name not in order_by))
    return (
        payments.groupBy(*TRANSACTION_KEY)
        .agg(F.max(record).alias("latest"), F.count("*").alias("records_seen"))
        .select(
            *TRANSACTION_KEY, *(f"latest.{name}" for name in columns), "records_seen"
        )
    )


def get_first_arrivals(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the record with the lowest ``seq``."""
    value_cols = [name for name in payments.columns if name not in (*keys, "seq")]
    return (
        payments.groupBy(*keys)
        .agg(F.min(F.struct("seq", *value_cols)).alias("first"))
        .select(
            *(name if name in keys else f"first.{name}" for name in payments.columns)
        )
    )


def pending_period_aggregates() -> list[Column]:
    """Return aggregates for the first pending and first success or failure times, null if none."""
    status = F.col("status")
    record_ts = F.col("record_ts")
    return [
        F.min(F.when(status == PENDING, record_ts)).alias("pending_since"),
        F.min(F.when(status.isin(SUCCESS, FAILED), record_ts)).alias("decided_at"),
    ]
