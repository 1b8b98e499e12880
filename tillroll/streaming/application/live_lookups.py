"""Serve streaming lookup requests from tables that another stream updates concurrently."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import DAY, period_index
from tillroll.operators.lookups import (
    TOTAL_AMOUNT_ENDPOINT,
    TX_COUNT,
    lookup_counts,
    lookup_totals,
    get_endpoint_calls,
)
from tillroll.operators.unify import union_all
from tillroll.sources import inputs
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import MicroBatch, Table
from tillroll.streaming.application.payments import PaymentApplication
from tillroll.streaming.job import StreamJob
from tillroll.streaming.replay import Replay, read_unified_archives
from tillroll.workspace import run_folder


class LiveLookups(StreamJob):
    """Serves each batch of requests from the latest commit of the totals and counts tables.

    A response has ``state`` ``ok``, or ``not_ready`` with a null value if its table has no commits.
    ``payment_batch`` is the last payment batch committed to that table. Requests are deduplicated
    within each batch, and requests to other endpoints are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Outputs):
        super().__init__(spark, folder)
        self.tables = tables
        self.answers = Table(spark, f"{folder}/answers")

    def write(self, df: DataFrame, batch: MicroBatch) -> None:
        totals = self._answer(df, TOTAL_AMOUNT_ENDPOINT, self.tables.totals)
        counts = self._answer(df, TX_COUNT, self.tables.counts)
        self.answers.append(totals.unionByName(counts), batch)

    @staticmethod
    def _answer(requests: DataFrame, endpoint: str, table: Table) -> DataFrame:
        calls = get_endpoint_calls(requests, endpoint)
        commit = table.latest()
        total, windows = F.lit(None), F.lit(None)
        if commit.version and endpoint == TOTAL_AMOUNT_ENDPOINT:
            calls = lookup_totals(calls, table.read(commit))
            total = F.col("total_amount")
        elif commit.version:
            calls = lookup_counts(calls, table.read(commit))
            windows = F.to_json("windows")
        return calls.select(
            "request_id",
            F.lit(endpoint).alias("endpoint"),
            "payment_method",
            "requested_at",
            F.lit("ok" if commit.version else "not_ready").alias("state"),
            F.lit(commit.progress.get("number")).cast("long").alias("payment_batch"),
            total.cast("double").alias("total_amount"),
            windows.cast("string").alias("windows_json"),
        )


class _UnifiedApplication(PaymentApplication):
    """A `PaymentApplication` for a single stream of already decoded and unified payments."""

    def transform(self, payments: DataFrame) -> DataFrame:
        return payments.withColumn("reason", F.lit(None).cast("string"))


def stream_live_lookups(
    spark: SparkSession, data_dir: str, interval: timedelta = DAY
) -> DataFrame:
    """Replay the archive and the request log as two concurrent streaming queries.

    Both advance together in steps of ``interval``. Requests made during a step are served from
    the payments that arrived before the first payment timestamped after that step.
    """
    folder = run_folder(spark, "live-lookups")
    tables = Outputs.under(spark, folder, "totals", "counts")
    payment_job = _UnifiedApplication(spark, f"{folder}/payments", tables)
    lookup_job = LiveLookups(spark, f"{folder}/requests", tables)

    # Use one stream for both payment methods so the running query never reads a partial delivery.
    archive = union_all(*read_unified_archives(spark, data_dir, "amount", "status"))
    payment_replay = Replay(
        [archive], _arrival_step(archive, interval), f"{payment_job.folder}/replay"
    )
    request_log = inputs.lookup_requests(spark, data_dir)
    request_step = period_index("requested_at", interval)
    request_replay = Replay([request_log], request_step, f"{lookup_job.folder}/replay")

    with (
        payment_job.running(*payment_replay.streams) as payment_query,
        lookup_job.running(*request_replay.streams) as lookup_query,
    ):
        for step in sorted(
            {*payment_replay.deliveries(), *request_replay.deliveries()}
        ):
            payment_replay.release(step)
            payment_query.processAllAvailable()
            request_replay.release(step)
            lookup_query.processAllAvailable()
    return lookup_job.answers.read()


def _arrival_step(payments: DataFrame, interval: timedelta) -> Column:
    """Return each payment's replay step, based on the running max record time in arrival order."""
    step_starts = (
        payments.groupBy(period_index("record_ts", interval))
        .agg(F.min("seq"))
        .collect()
    )
    cases = (
        F.when(F.col("seq") >= first_seq, step)
        for step, first_seq in sorted(step_starts)[::-1]
    )
    return F.coalesce(*cases, F.lit(0))
