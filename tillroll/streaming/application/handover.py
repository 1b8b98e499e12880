"""Batch-to-streaming handover: seed the tables from the archive, then apply streaming updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import method_totals
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.sources.outputs import Outputs
from tillroll.streaming.application.payments import PaymentApplication
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay
from tillroll.workspace import run_folder


def seed_from_archive(outputs: Outputs, archive: DataFrame) -> None:
    """Seed the totals and counts tables if they do not exist. Safe to call on every startup."""
    if not outputs.totals.is_ready():
        outputs.totals.replace(method_totals(accepted(archive)))
    if not outputs.counts.is_ready():
        outputs.counts.replace(on_time_counts(accepted(archive)))


def archive_to_stream_handover(
    spark: SparkSession, data_dir: str, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Seed the tables from the archive, stream the raw feeds, and compare totals per method."""
    folder = run_folder(spark, "handover")
    outputs = Outputs.under(spark, folder, "rejects", "totals", "counts")
    seed_from_archive(outputs, inputs.archive(spark, data_dir))
    archive_totals = outputs.totals.read().withColumnRenamed(
        "total_amount", "archive_amount"
    )

    replay(
        PaymentApplication(spark, folder, outputs),
        inputs.read_raw_feeds(spark, data_dir),
        num_deliveries,
    )

    counts_by_method = (
        outputs.counts.read()
        .groupBy("payment_method")
        .agg(F.sum("tx_count").alias("counted"), F.count("*").alias("minutes_counted"))
    )
    return (
        outputs.totals.read()
        .join(counts_by_method, "payment_method")
        .join(archive_totals, "payment_method", "left")
        .fillna({"archive_amount": 0.0})
        .select(
            "payment_method",
            "archive_amount",
            "total_amount",
            "counted",
            "minutes_counted",
        )
    )
