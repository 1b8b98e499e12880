"""Redrive payments that were quarantined only because of an unparseable payment timestamp.

No aggregate depends on that timestamp, so these payments can be recovered. Run this while the
application is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import method_totals
from tillroll.operators.lateness import on_time_counts
from tillroll.operators.routing import DEAD_LETTER, UNIFIED, accepted
from tillroll.operators.unify import decode_and_unify, union_all
from tillroll.plans.upkeep.counts import OPEN_MINUTES
from tillroll.schemas import METHODS, RAW_FEED_SCHEMA, UNIFIED_PAYMENTS_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.marks import (
    advance_high_water_marks,
    max_per_method,
    high_water_mark_for_method,
)
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import Table
from tillroll.streaming.application.payments import PaymentApplication
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay
from tillroll.workspace import IntermediateTable, run_folder, scratch_space

_REDRIVEN = "redriven"


def redrive(outputs: Outputs, recovered: Table) -> None:
    """Move ``bad_timestamp`` rejects to ``recovered`` and add them to the other outputs.

    They are treated as arriving last, with a null ``payment_ts`` and their original record time.
    Each table commits a per-feed ``seq`` high-water mark together with the data, and the rejects
    are updated last, so a repeated or interrupted redrive creates no duplicates.
    """
    is_recoverable = F.col("reason") == "bad_timestamp"
    method = F.col("payment_method")
    sinks, rejects, totals, counts = outputs.tables()
    rejects_commit = rejects.latest()
    recoverable = rejects.read(rejects_commit).filter(is_recoverable)
    feeds = (
        recoverable.filter(method == name).select(*RAW_FEED_SCHEMA.names)
        for name in METHODS
    )

    def filter_new(table: Table, df: DataFrame) -> DataFrame:
        high_water_mark = high_water_mark_for_method(
            table.latest().progress.get(_REDRIVEN, {})
        )
        return df.filter(high_water_mark.isNull() | (F.col("seq") > high_water_mark))

    def build_progress(table: Table) -> dict:
        previous = table.latest().progress
        return previous | {
            _REDRIVEN: advance_high_water_marks(
                previous.get(_REDRIVEN, {}), staged.measures
            )
        }

    with scratch_space(rejects.spark):
        decoded = decode_and_unify(*feeds).select(*UNIFIED_PAYMENTS_SCHEMA.names)
        staged = IntermediateTable(
            decoded, count=F.count("*"), **max_per_method(F.col("seq"))
        )
        if not staged.measures["count"] and recovered.is_ready():
            return
        accepted_payments = accepted(staged.rows)
        sinks.append(
            outputs.sinks.records(filter_new(sinks, staged.rows)),
            progress=build_progress(sinks),
        )
        totals.replace(
            method_totals(filter_new(totals, accepted_payments), totals.read()),
            progress=build_progress(totals),
        )
        updated_counts = on_time_counts(
            filter_new(counts, accepted_payments), counts.read()
        )
        counts.upsert(
            updated_counts, progress=build_progress(counts) | {OPEN_MINUTES: None}
        )
        recovered.append(
            filter_new(recovered, recoverable), progress=build_progress(recovered)
        )
        remaining_rejects = rejects.read(rejects_commit).filter(~is_recoverable)
        rejects.replace(remaining_rejects, progress=rejects_commit.progress)


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Run the application, redrive ``bad_timestamp`` rejects, and summarise outputs per method."""
    folder = folder or run_folder(spark, "redrive")
    outputs = Outputs.under(spark, folder, sink_format="parquet", sole_writer=True)
    replay(
        PaymentApplication(spark, folder, outputs),
        inputs.read_raw_feeds(spark, data_dir),
        deliveries,
    )
    recovered = Table(spark, f"{folder}/recovered")
    redrive(outputs, recovered)

    metrics = {
        "recovered": (recovered.read(), F.lit(1)),
        "still_quarantined": (outputs.rejects.read(), F.lit(1)),
        "dead_letters": (outputs.sinks.read(DEAD_LETTER), F.lit(1)),
        "unified_rows": (outputs.sinks.read(UNIFIED), F.lit(1)),
        "total_amount": (outputs.totals.read(), F.col("total_amount")),
        "counted": (outputs.counts.read(), F.col("tx_count")),
    }
    metric_dfs = (
        df.select("payment_method", value.alias(name))
        for name, (df, value) in metrics.items()
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    return union_all(*metric_dfs).groupBy("payment_method").agg(*sums).fillna(0)
