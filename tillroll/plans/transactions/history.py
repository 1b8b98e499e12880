"""Transaction status history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordered import Timeline, collapse_runs
from tillroll.operators.states import TRANSACTION_KEY
from tillroll.sources import inputs
from tillroll.sources.tables import overwrite_table
from tillroll.workspace import run_folder


def build_status_history(payments: DataFrame) -> DataFrame:
    """Collapse each transaction's consecutive same-status records into versions, by record time.

    Each version is valid until the next one starts; the current version has a null ``valid_to``.
    """
    records = payments.filter(F.col("transaction_id").isNotNull())
    timeline = Timeline(records, TRANSACTION_KEY, ["record_ts", "seq"])
    return collapse_runs(timeline, records, "status").select(
        *TRANSACTION_KEY,
        F.col("run_no").cast("int").alias("version_no"),
        "status",
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("run_length").alias("records_seen"),
    )


def payment_status_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the status history table for the archived transactions."""
    versions = build_status_history(inputs.archive(spark, data_dir))
    return overwrite_table(versions, folder or run_folder(spark, "status-history"))
