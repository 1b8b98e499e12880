"""The payment application as a single streaming query."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import is_accepted, is_declined
from tillroll.operators.aggregates import WINDOW_KEY, method_totals
from tillroll.operators.codec import fail_on_bad_records, readable, get_rejected_records
from tillroll.operators.lookups import LOOK_BACK
from tillroll.operators.routing import accepted
from tillroll.operators.unify import decode_and_unify, decode_outcomes, union_all
from tillroll.schemas import METHODS, UNIFIED_PAYMENTS_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import MicroBatch, SecondWriter, Table
from tillroll.streaming.application.counts import (
    CountStrategy,
    ExpiringCountStrategy,
    RetainingCountStrategy,
)
from tillroll.streaming.job import StreamJob
from tillroll.streaming.order import ArrivalOrderTracker
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay
from tillroll.workspace import IntermediateTable, run_folder, run_concurrently

_METRIC_INPUT_COLUMNS = (
    "payment_method",
    "seq",
    "record_ts",
    "amount",
    "status",
    "reason",
)


class PaymentApplication(StreamJob):
    """Decodes the card and GPay feeds once per batch and updates every configured output.

    Takes the two raw feed streams as input. For each payment method, ``seq`` must increase across
    batches, which makes the result independent of batch boundaries. Otherwise the job raises
    `OutOfOrder` before writing any output for the batch. The totals and counts tables serve as
    the job's state, so it continues from any backfilled values.

    Batches are not cached in memory. A single pass decodes, aggregates and materialises each batch
    as Parquet, from which the remaining outputs read only the columns they need.

    Each batch's progress report includes the observed metric ``records``, with counts of received,
    bad and declined records.

    Args:
        strict: fail on a bad record instead of quarantining it.
        counting: strategy for computing per-minute counts and retaining them in the counts table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outputs: Outputs | None = None,
        strict: bool = False,
        counting: CountStrategy = RetainingCountStrategy(),
    ):
        super().__init__(spark, folder)
        self.outputs = outputs or Outputs.under(spark, folder)
        self.strict, self.counting = strict, counting
        self._generation = self.outputs.generation()

    @property
    def checkpoint(self) -> str:
        return "-".join(filter(None, [super().checkpoint, self._generation]))

    def transform(self, card_feed: DataFrame, gpay_feed: DataFrame) -> DataFrame:
        decode = decode_and_unify if self.outputs.sinks else decode_outcomes
        decoded_df = decode(card_feed, gpay_feed)
        if self.strict:
            decoded_df = fail_on_bad_records(
                decoded_df, "payment_method", "topic_partition", "topic_offset"
            )
        if not (self.outputs.sinks or self.outputs.rejects):
            decoded_df = decoded_df.select(*_METRIC_INPUT_COLUMNS)
        return decoded_df.observe(
            "records",
            F.count("*").alias("received"),
            F.count("reason").alias("bad"),
            F.count_if(F.col("reason").isNull() & is_declined()).alias("declined"),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        outputs = self.outputs
        if outputs.generation() != self._generation:
            raise SecondWriter(
                "The outputs were reset while the application was running"
            )
        is_paid = F.col("reason").isNull() & is_accepted()
        method = F.col("payment_method")
        metric_exprs = ArrivalOrderTracker.measures() | {
            f"paid_{name}": F.sum(F.when(is_paid & (method == name), F.col("amount")))
            for name in METHODS
        }
        if outputs.sinks or outputs.rejects or outputs.counts:
            staged = IntermediateTable(batch_df, **metric_exprs)
            batch_df, metrics = staged.rows, staged.measures
        else:
            metrics = batch_df.agg(
                *(expr.alias(name) for name, expr in metric_exprs.items())
            ).first()
            metrics = metrics.asDict()
        ArrivalOrderTracker(self.spark, self.checkpoint).admit(batch, metrics)

        updates = [
            (outputs.rejects, partial(self._quarantine, batch_df)),
            (outputs.sinks, partial(self._route, batch_df)),
            (outputs.totals, partial(self._add_to_totals, metrics)),
            (outputs.counts, partial(self._add_to_counts, batch_df)),
        ]
        run_concurrently(
            self.spark,
            *(partial(update, batch) for output, update in updates if output),
        )

    def _quarantine(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        self.outputs.rejects.append(get_rejected_records(decoded_df), batch)

    def _route(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        self.outputs.sinks.append(
            readable(decoded_df).select(*UNIFIED_PAYMENTS_SCHEMA.names), batch
        )

    def _add_to_totals(
        self, metrics: Mapping[str, float | None], batch: MicroBatch
    ) -> None:
        totals = self.outputs.totals
        sums = F.array(
            *(F.lit(metrics[f"paid_{name}"]).cast("double") for name in METHODS)
        )
        per_method = F.explode(F.map_from_arrays(F.lit(list(METHODS)), sums))
        amounts_df = self.spark.range(0, 1, 1, 1).select(
            per_method.alias("payment_method", "amount")
        )
        if (existing_df := totals.read_if_ready()) is not None:
            amounts_df = amounts_df.union(existing_df)
        # There are only a few rows, so coalesce to one partition to avoid a shuffle.
        totals.replace(
            method_totals(amounts_df.dropna().coalesce(1)),
            batch,
            totals.latest().progress,
        )

    def _add_to_counts(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        if not self.outputs.counts.holds(batch):
            self.counting.update(
                self.outputs.counts, accepted(readable(decoded_df)), batch
            )


def payment_stream_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Run the full application on the raw feeds and summarise each output by payment method."""
    outputs = _run_on_feeds(spark, data_dir, folder, deliveries)
    group_columns = ("output_name", "payment_method")
    sinks_df = (
        outputs.sinks.read(only=["payment_method", "amount"])
        .withColumnRenamed("sink_name", "output_name")
        .groupBy(*group_columns)
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )
    totals_df = outputs.totals.read().withColumn("output_name", F.lit("totals"))
    counts_df = (
        outputs.counts.read()
        .withColumn("output_name", F.lit("minute_counts"))
        .groupBy(*group_columns)
        .agg(F.sum("tx_count").alias("payments"))
    )
    return union_all(sinks_df, totals_df, counts_df)


def stream_route_payments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Route the raw feeds to the four sinks and return the records from all of them."""
    outputs = _run_on_feeds(spark, data_dir, folder, deliveries, "sinks", "rejects")
    return outputs.sinks.read().select("sink_name", *UNIFIED_PAYMENTS_SCHEMA.names)


def stream_total_by_method(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a running total of accepted amounts per payment method from the raw feeds."""
    return _run_on_feeds(spark, data_dir, folder, deliveries, "totals").totals.read()


def stream_count_per_minute(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Count accepted payments per method and minute from the raw feeds, with no grace period."""
    return _run_on_feeds(spark, data_dir, folder, deliveries, "counts").counts.read()


def stream_counts_expiry(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    retention: timedelta = LOOK_BACK,
) -> DataFrame:
    """Count payments per minute, archive expired windows, and return live and archived counts."""
    folder = folder or run_folder(spark, "counts-expiry")
    outputs = Outputs.under(spark, folder, "counts")
    history = Table(spark, f"{folder}/history")
    job = PaymentApplication(
        spark, folder, outputs, counting=ExpiringCountStrategy(history, retention)
    )
    replay(job, inputs.read_raw_feeds(spark, data_dir), deliveries)
    return union_all(
        *(
            table.read().select(*WINDOW_KEY, "tx_count", F.lit(name).alias("stored_in"))
            for name, table in {"live": outputs.counts, "history": history}.items()
        )
    )


def _run_on_feeds(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    deliveries: int,
    *output_names: str,
) -> Outputs:
    folder = folder or run_folder(spark, "application")
    job = PaymentApplication(spark, folder, Outputs.under(spark, folder, *output_names))
    replay(job, inputs.read_raw_feeds(spark, data_dir), deliveries)
    return job.outputs
