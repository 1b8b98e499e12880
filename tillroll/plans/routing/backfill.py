"""Run the full payment pipeline as a batch backfill over the archive."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import utc_date
from tillroll.operators.aggregates import method_totals
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.routing import accepted
from tillroll.operators.unify import unify_methods, union_all
from tillroll.schemas import CARD_PAYMENTS_SCHEMA, GPAY_PAYMENTS_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.outputs import GENERATION, Outputs
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder, scratch_space, run_concurrently


def backfill(
    spark: SparkSession,
    card_path: str,
    gpay_path: str,
    outputs: Outputs,
    reset: bool = False,
) -> None:
    """Rebuild the sinks, totals and counts from both archives, overwriting existing data.

    Both archives are validated against their schemas before anything is written. Each output scans
    only the Parquet columns it needs, which is cheaper than caching the archive.

    Args:
        reset: also overwrite outputs written by a streaming query, which must be stopped first. It
            will then restart with a new checkpoint and read its feeds from the beginning.

    Raises:
        SecondWriter: if a streaming query has written to an output and ``reset`` is false.
    """
    payments = unify_methods(
        inputs.read_validated_parquet(spark, card_path, CARD_PAYMENTS_SCHEMA),
        inputs.read_validated_parquet(spark, gpay_path, GPAY_PAYMENTS_SCHEMA),
    )
    if not reset:
        for table in outputs.tables():
            replace(table, sole_writer=False).check_writer()
    commit_metadata = {
        GENERATION: uuid.uuid4().hex[:8] if reset else outputs.generation()
    }

    def rebuild(table: Table, build_df: Callable[[], DataFrame]) -> None:
        table.as_sole_writer().replace(build_df(), progress=commit_metadata)

    sinks, rejects = outputs.sinks, outputs.rejects
    targets = [
        (sinks and sinks.table, lambda: sinks.records(payments)),
        (outputs.totals, lambda: method_totals(accepted(payments))),
        (outputs.counts, lambda: on_time_counts(accepted(payments))),
    ]
    if rejects and rejects.is_ready():
        targets.append((rejects, lambda: rejects.read().limit(0)))
    with scratch_space(spark):
        run_concurrently(
            spark,
            *(partial(rebuild, table, build_df) for table, build_df in targets if table)
        )


def summarise_outputs_by_day(outputs: Outputs) -> DataFrame:
    """Summarise each output per method and day. Totals use the date of their latest payment."""
    group_key = ("output_name", "payment_method", "record_date")
    sinks = (
        outputs.sinks.read(only=["payment_method", "amount"])
        .withColumnRenamed("sink_name", "output_name")
        .groupBy(*group_key)
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )
    minute_counts = outputs.counts.read().withColumn(
        "record_date", utc_date("window_start")
    )
    daily_counts = (
        minute_counts.withColumn("output_name", F.lit("minute_counts"))
        .groupBy(*group_key)
        .agg(F.sum("tx_count").alias("payments"))
    )
    # A method's most recent payment is never late, so its date can be derived from the counts.
    latest_dates = minute_counts.groupBy("payment_method").agg(
        F.max("record_date").alias("record_date")
    )
    totals = outputs.totals.read().join(latest_dates, "payment_method", "left")
    return union_all(
        sinks, daily_counts, totals.withColumn("output_name", F.lit("totals"))
    )


def payment_backfill_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill new outputs from the archive and return their daily summary."""
    outputs = Outputs.under(
        spark, folder or run_folder(spark, "backfill"), sink_format="parquet"
    )
    backfill(spark, *inputs.archive_paths(data_dir), outputs)
    return summarise_outputs_by_day(outputs)
