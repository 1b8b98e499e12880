"""Windowed aggregates over streams of unified payments. Open windows are readable at all times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, amount_overflow_reason
from tillroll.functions.sketches import distinct_estimate, distinct_sketch
from tillroll.functions.status import is_declined
from tillroll.functions.times import HOUR, MINUTE, to_micros, period_start
from tillroll.operators.aggregates import WINDOW_KEY, add_stored_totals
from tillroll.operators.routing import accepted
from tillroll.sources.tables import DELETED, MicroBatch, Table
from tillroll.streaming.job import AggregateJob, UnifiedPaymentJob
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay_archive
from tillroll.workspace import run_folder


class CountsWithGrace(AggregateJob):
    """Count accepted payments per method and minute, keeping state only for open windows.

    The watermark lags the latest accepted payment across both methods by ``grace``. Payments
    within the grace period are always counted; later ones count only until Spark evicts their
    window's state.
    """

    key = WINDOW_KEY

    def __init__(self, spark: SparkSession, folder: str, grace: timedelta = 2 * MINUTE):
        super().__init__(spark, folder)
        self.grace = grace

    def aggregate(self, payments: DataFrame) -> DataFrame:
        return (
            accepted(payments)
            .withWatermark("record_ts", f"{to_micros(self.grace)} microseconds")
            .groupBy("payment_method", F.window("record_ts", "1 minute"))
            .count()
            .select(
                "payment_method",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.col("count").alias("tx_count"),
            )
        )


class SlidingTotals(UnifiedPaymentJob):
    """Compute the count and total cents of accepted payments per method and sliding window.

    Windows are ``minutes`` long and slide by one minute. Windowing the stream directly would
    duplicate every payment into each of its windows, so each micro-batch is pre-aggregated per
    minute, then rolled up into windows and added to the stored totals. Late payments are always
    counted.
    """

    figures = ("tx_count", "total_amount")

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 10):
        super().__init__(spark, folder)
        self.minutes = minutes
        self.table = Table(spark, f"{folder}/table", key=WINDOW_KEY)

    def unusable(self) -> Column:
        return amount_overflow_reason()

    def write(self, df: DataFrame, batch: MicroBatch) -> None:
        batch_totals = (
            accepted(df)
            .select("payment_method", "record_ts", round_to_cents().alias("amount"))
            .groupBy(
                "payment_method", period_start("record_ts", MINUTE).alias("minute")
            )
            .agg(F.count("*").alias("tx_count"), F.sum("amount").alias("total_amount"))
            .groupBy(
                "payment_method",
                F.window("minute", f"{self.minutes} minutes", "1 minute"),
            )
            .agg(*(F.sum(name).alias(name) for name in self.figures))
            .select(
                "payment_method",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                *self.figures,
            )
        )
        stored_totals = self.table.read_if_ready()
        self.table.upsert(
            add_stored_totals(batch_totals, stored_totals, WINDOW_KEY, self.figures),
            batch,
        )


class DeclineAlerts(AggregateJob):
    """Flag windows in which a payment method's decline rate exceeds ``max_percent``.

    A window needs at least ``min_payments`` payments to trigger an alert. Late payments are
    counted, so they can raise an alert or delete an existing one from the table.
    """

    key = WINDOW_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = 10 * MINUTE,
        min_payments: int = 5,
        max_percent: int = 40,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.min_payments = min_payments
        self.max_percent = max_percent

    def aggregate(self, payments: DataFrame) -> DataFrame:
        total = F.col("payments")
        declined = F.col("declined")
        should_alert = (total >= self.min_payments) & (
            declined * 100 > total * self.max_percent
        )
        window_start = period_start("record_ts", self.length).alias("window_start")
        return (
            payments.groupBy("payment_method", window_start)
            .agg(
                F.count("*").alias("payments"),
                F.count_if(is_declined()).alias("declined"),
            )
            .withColumns({"decline_rate": declined / total, DELETED: ~should_alert})
        )


class HourlyPayers(AggregateJob):
    """Count accepted payments and their approximate distinct users per method and hour."""

    key = ("payment_method", "hour_start")

    def aggregate(self, payments: DataFrame) -> DataFrame:
        approx_users = distinct_estimate(distinct_sketch("user_id"))
        return (
            accepted(payments)
            .filter(F.col("user_id").isNotNull())
            .groupBy(
                "payment_method", period_start("record_ts", HOUR).alias("hour_start")
            )
            .agg(F.count("*").alias("payments"), approx_users.alias("approx_users"))
        )


def stream_counts_with_grace(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the archive and return per-minute counts with a two-minute watermark delay.

    The watermark advances only between ``deliveries``, so a higher value drops more late payments.
    """
    job = CountsWithGrace(spark, folder or run_folder(spark, "counts-with-grace"))
    replay_archive(job, data_dir, deliveries, "status")
    return job.table.read()


def stream_sliding_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the archive and return totals over ten-minute windows that slide by one minute."""
    job = SlidingTotals(spark, folder or run_folder(spark, "sliding-totals"))
    replay_archive(job, data_dir, deliveries, "amount", "status")
    return job.table.read()


def stream_decline_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the archive and return ten-minute windows with over twice the usual decline rate."""
    job = DeclineAlerts(spark, folder or run_folder(spark, "decline-alerts"))
    replay_archive(job, data_dir, deliveries, "status")
    return job.table.read()


def stream_approx_distinct_users(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay the archive and return approximate distinct payer counts per method and hour."""
    job = HourlyPayers(spark, folder or run_folder(spark, "hourly-payers"))
    replay_archive(job, data_dir, deliveries, "user_id", "status")
    return job.table.read()
