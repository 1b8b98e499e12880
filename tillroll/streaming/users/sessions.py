"""Sessionisation of each user's payment attempts.

Spark's session windows either drop late rows or re-emit every session in every batch. Rows here
can arrive arbitrarily late, so each batch is merged with its users' stored sessions instead.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.status import is_declined
from tillroll.functions.times import (
    MINUTE,
    to_micros,
    period_index,
    shift_timestamp,
    time_literal,
)
from tillroll.schemas import CARD
from tillroll.sources.tables import DELETED, MicroBatch, Table
from tillroll.streaming.job import UnifiedPaymentJob
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay_archive
from tillroll.workspace import IntermediateTable, run_folder

_COUNT_COLUMNS = ("payments", "declined", "card_payments")


class UserSessions(UnifiedPaymentJob):
    """Maintains a table of user sessions. Inactivity longer than ``gap`` starts a new session."""

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = 30 * MINUTE):
        super().__init__(spark, folder)
        self.gap = gap
        key_columns = ["user_id", "session_start"]
        self.table = Table(
            spark, f"{folder}/table", key=key_columns, sort_by=["last_ts"]
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        partial_sessions_df = self._pieces(batch_df)
        if self.table.is_ready():
            staged = IntermediateTable(
                partial_sessions_df,
                periods=F.collect_set(period_index("last_ts", self.gap)),
            )
            existing_df = self._stored_near(staged.measures["periods"])
            partial_sessions_df = staged.rows.unionByName(
                existing_df.join(staged.rows, "user_id", "left_semi")
            )
        self.table.upsert(self._merge(partial_sessions_df), batch)

    def _stored_near(self, periods: Collection[int]) -> DataFrame:
        """Read stored sessions that overlap the given ``gap``-length periods or adjacent ones.

        Sessions only grow, so the predicate can safely be pushed down to every file to skip data
        outside these time ranges.
        """
        scan_periods = {n + offset for n in periods for offset in (-1, 0, 1)}
        gap_micros = to_micros(self.gap)
        starts = sorted(
            n * gap_micros for n in scan_periods if n - 1 not in scan_periods
        )
        ends = sorted(
            (n + 1) * gap_micros for n in scan_periods if n + 1 not in scan_periods
        )
        overlap_conditions = [
            (F.col("last_ts") >= time_literal(start))
            & (F.col("session_start") < time_literal(end))
            for start, end in zip(starts, ends, strict=True)
        ]
        return self.table.read(where=_any_of(overlap_conditions)).withColumn(
            "stored", F.lit(True)
        )

    def _pieces(self, payments_df: DataFrame) -> DataFrame:
        """Pre-aggregate payments into one partial session per user and ``gap``-length period.

        A user's payments in one period always share a session, so even a high-volume user is
        reduced to one row per period.
        """
        return (
            payments_df.filter(F.col("user_id").isNotNull())
            .groupBy("user_id", period_index("record_ts", self.gap).alias("period"))
            .agg(
                F.min("record_ts").alias("session_start"),
                F.max("record_ts").alias("last_ts"),
                F.count("*").alias("payments"),
                F.count_if(is_declined()).alias("declined"),
                F.count_if(F.col("payment_method") == CARD).alias("card_payments"),
            )
            .drop("period")
            .withColumn("stored", F.lit(False))
        )

    def _merge(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return changed sessions, plus a tombstone for each stored session merged into another."""
        user_window = Window.partitionBy("user_id").orderBy(
            "session_start", F.desc("stored")
        )
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        session_expiry = shift_timestamp(
            F.max("last_ts").over(preceding_window), self.gap
        )
        is_session_start = F.coalesce(
            F.col("session_start") > session_expiry, F.lit(True)
        )
        session_window = Window.partitionBy("user_id", "session_no")
        return (
            partial_sessions_df.withColumn("opens", is_session_start)
            .withColumn("session_no", F.count_if("opens").over(user_window))
            .withColumns(
                {
                    "untouched": F.bool_and("stored").over(session_window),
                    "last_ts": F.max("last_ts").over(session_window),
                    **{
                        name: F.sum(name).over(session_window)
                        for name in _COUNT_COLUMNS
                    },
                }
            )
            .filter(~F.col("untouched") & (F.col("opens") | F.col("stored")))
            .withColumn(DELETED, ~F.col("opens"))
            .select("user_id", "session_start", "last_ts", *_COUNT_COLUMNS, DELETED)
        )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive into user sessions with a thirty-minute inactivity gap."""
    job = UserSessions(spark, folder or run_folder(spark, "user-sessions"))
    replay_archive(job, data_dir, deliveries, "user_id", "status")
    return job.table.read()
