"""Temporal pattern detection over each user's payments, with support for arbitrarily late data.

A stream-stream join would produce every pair of a high-volume user's payments, and without a
watermark its state would grow unbounded. These jobs persist the payments instead and recompute
only the time ranges affected by each batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import is_declined
from tillroll.functions.times import HOUR, MINUTE, period_index, shift_timestamp
from tillroll.operators.joins import join_lookup
from tillroll.operators.temporal import count_trailing, count_upcoming
from tillroll.schemas import CARD, GPAY
from tillroll.sources.tables import MicroBatch, Table
from tillroll.streaming.job import UnifiedPaymentJob
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay_archive
from tillroll.workspace import IntermediateTable, materialise, run_folder


class VelocityAlerts(UnifiedPaymentJob):
    """Flags payments whose user made at least ``min_attempts`` attempts in the trailing ``span``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        span: timedelta = MINUTE,
        min_attempts: int = 5,
    ):
        super().__init__(spark, folder)
        self.span, self.min_attempts = span, min_attempts
        self.history = PaymentHistory(spark, f"{folder}/history", ["user_id"], span)
        self.table = Table(spark, f"{folder}/table", key=["payment_method", "seq"])

    def transform(self, *streams: DataFrame) -> DataFrame:
        payments_df = super().transform(*streams).filter(F.col("user_id").isNotNull())
        return payments_df.select("payment_method", "seq", "user_id", "record_ts")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        candidates_df = self.history.add(batch_df, batch)
        affected_df = candidates_df.filter("record_ts >= first_new").select(
            *batch_df.columns
        )
        counts_df = count_trailing(affected_df, candidates_df, ["user_id"], self.span)
        alerts_df = counts_df.filter(F.col("matches") >= self.min_attempts)
        self.table.upsert(alerts_df.withColumnRenamed("matches", "attempts"), batch)


class CardToGpayFallback(UnifiedPaymentJob):
    """Finds declined card payments whose user paid the same amount by GPay within ``span``.

    Takes the card stream and the GPay stream as input.
    """

    keys = ("user_id", "amount")

    def __init__(self, spark: SparkSession, folder: str, span: timedelta = 10 * MINUTE):
        super().__init__(spark, folder)
        self.span = span
        self.history = PaymentHistory(spark, f"{folder}/history", self.keys, span)
        self.table = Table(spark, f"{folder}/table", key=["seq"])

    def transform(self, card_df: DataFrame, gpay_df: DataFrame) -> DataFrame:
        return (
            card_df.filter(is_declined())
            .unionByName(gpay_df.filter(~is_declined()))
            .filter(F.col("user_id").isNotNull())
            .select("payment_method", "seq", *self.keys, "record_ts")
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        method = F.col("payment_method")
        candidates_df = self.history.add(batch_df, batch)
        affected_df = candidates_df.filter("record_ts <= last_new").select(
            *batch_df.columns
        )
        declines_df = affected_df.filter(method == CARD)
        counts_df = count_upcoming(
            declines_df, candidates_df.filter(method == GPAY), self.keys, self.span
        )
        matches_df = counts_df.filter(F.col("matches") > 0).select(
            "seq",
            *self.keys,
            "record_ts",
            F.col("matches").alias("gpay_matches"),
            F.col("next_ts").alias("first_gpay_ts"),
        )
        self.table.upsert(matches_df, batch)


class PaymentHistory:
    """All processed payments, partitioned by hour and sorted by key.

    Each batch reads only the affected hourly partitions, filtered to the batch's key range.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], span: timedelta
    ):
        self._table = Table(spark, path, partition_by=["hour"], sort_by=keys)
        self._keys, self._span = list(keys), span

    def add(self, payments_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Append a batch and return it along with the historical rows in the affected time ranges.

        For each key and hour, the range runs from ``first_new - span`` to ``last_new + span``.
        ``first_new`` and ``last_new`` are the earliest and latest timestamps of new payments within
        ``span`` of that hour. For a new payment, both equal its own timestamp.
        """
        record_ts = F.col("record_ts")
        leading_key = F.col(self._keys[0])
        staged = IntermediateTable(
            payments_df,
            hours=F.collect_set(self._hours()),
            least=F.min(leading_key),
            greatest=F.max(leading_key),
        )
        metrics = staged.measures
        is_first_batch = not self._table.is_ready()
        metadata_columns = {
            "batch": F.lit(batch.number).cast("long"),
            "hour": period_index(record_ts, HOUR),
        }
        self._table.append(
            staged.rows.withColumns(metadata_columns).hint("rebalance", "hour"), batch
        )

        new_df = staged.rows.withColumns(
            {"first_new": record_ts, "last_new": record_ts}
        )
        if is_first_batch or not metrics["hours"]:
            return new_df
        affected_partitions = {
            f"hour={hour}" for hours in metrics["hours"] for hour in hours
        }
        history_df = (
            self._table.read_partitions(affected_partitions)
            .filter(leading_key.between(metrics["least"], metrics["greatest"]))
            .filter(F.col("batch") < batch.number)
        )
        return new_df.union(
            materialise(
                self._stretches(history_df, staged.rows).select(*new_df.columns)
            )
        )

    def _hours(self) -> Column:
        """Return the indexes of the hourly partitions within ``span`` of a payment."""
        bounds = (
            shift_timestamp("record_ts", offset) for offset in (-self._span, self._span)
        )
        return F.sequence(*(period_index(bound, HOUR) for bound in bounds))

    def _stretches(self, history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        record_ts, span = F.col("record_ts"), self._span
        time_bounds_df = (
            new_df.withColumn("hour", F.explode(self._hours()))
            .groupBy(*self._keys, "hour")
            .agg(
                F.min(record_ts).alias("first_new"), F.max(record_ts).alias("last_new")
            )
        )
        joined_df = join_lookup(
            history_df, time_bounds_df, [*self._keys, "hour"], "inner"
        )
        return joined_df.filter(
            record_ts.between(
                shift_timestamp("first_new", -span), shift_timestamp("last_new", span)
            )
        )


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive and alert on five or more attempts by one user within sixty seconds."""
    job = VelocityAlerts(spark, folder or run_folder(spark, "velocity-alerts"))
    replay_archive(job, data_dir, deliveries, "user_id")
    return job.table.read()


def stream_card_to_gpay_fallback(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream both archives and match card declines to their fallback GPay payments."""
    job = CardToGpayFallback(spark, folder or run_folder(spark, "card-to-gpay"))
    replay_archive(job, data_dir, deliveries, "user_id", "amount", "status")
    return job.table.read()
