"""Settlement amounts, counting each transaction once in its final state.

The running totals include every non-declined record: duplicates, pending payments that later
failed, and reversals. They measure traffic and cannot be used for settlement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents
from tillroll.functions.times import utc_date
from tillroll.operators.states import get_latest_records
from tillroll.operators.unify import union_all
from tillroll.schemas import FAILED, PENDING, REVERSED, SUCCESS
from tillroll.sources import inputs

_SETTLEMENT_STATUSES = {
    SUCCESS: "settled",
    PENDING: "pending",
    REVERSED: "reversed",
    FAILED: "declined",
}
_STATE_COLUMNS = ("amount", "status", "record_ts")


def summarise_settlement(payments: DataFrame) -> DataFrame:
    """Count transactions and records and sum exact amounts per method, day and ``standing``.

    A transaction's amount, day and settlement status come from its latest record. Unrecognised
    statuses map to ``unclear``, and each record without an id counts as a separate transaction.
    """
    has_id = F.col("transaction_id").isNotNull()
    transactions = union_all(
        get_latest_records(payments.filter(has_id), _STATE_COLUMNS),
        payments.filter(~has_id).select(
            "payment_method", *_STATE_COLUMNS, F.lit(1).alias("records_seen")
        ),
    )
    status_cases = (
        F.when(F.col("status") == status, name)
        for status, name in _SETTLEMENT_STATUSES.items()
    )
    return transactions.groupBy(
        "payment_method",
        utc_date("record_ts").alias("record_date"),
        F.coalesce(*status_cases, F.lit("unclear")).alias("standing"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("records_seen").alias("records_seen"),
        F.sum(round_to_cents()).alias("total_amount"),
    )


def daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive's deduplicated transactions by method, day and final status."""
    return summarise_settlement(inputs.archive(spark, data_dir))
