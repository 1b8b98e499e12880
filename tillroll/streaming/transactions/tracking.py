"""Latest-state tracking, deduplication and pending timeouts using per-transaction Spark state.

Duplicates and updates can arrive arbitrarily late, so the state, stored in RocksDB, never expires.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, shift_timestamp
from tillroll.operators.states import (
    TRANSACTION_KEY,
    get_latest_records,
    pending_period_aggregates,
)
from tillroll.operators.unify import union_all
from tillroll.sources.marks import (
    advance_high_water_marks,
    max_per_method,
    high_water_mark_for_method,
)
from tillroll.sources.tables import DELETED, MicroBatch, Table
from tillroll.streaming.job import UnifiedPaymentJob
from tillroll.streaming.order import ArrivalOrderTracker
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay_archive
from tillroll.workspace import IntermediateTable, materialise, run_folder

_DETAIL_COLUMNS = ("transaction_id", "user_id", "amount", "status")
_RECORD_COLUMNS = ("payment_method", "seq", *_DETAIL_COLUMNS, "record_ts")


class LatestStates(UnifiedPaymentJob):
    """Maintains the latest record for each transaction, ignoring older records that arrive late.

    Records with a null transaction ID are written to the ``without_id`` side table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(
            spark, f"{folder}/table", key=TRANSACTION_KEY, unique_keys=True
        )
        self.without_id = Table(spark, f"{folder}/without_id")

    def transform(self, *streams: DataFrame) -> DataFrame:
        records_df = super().transform(*streams).select(*_RECORD_COLUMNS)
        state_columns = [
            name for name in _RECORD_COLUMNS if name not in TRANSACTION_KEY
        ]
        latest_df = get_latest_records(records_df.filter(_has_id()), state_columns)
        return latest_df.unionByName(
            records_df.filter(~_has_id()), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Materialise a new batch inside the table so its files are committed without a rewrite.
        # Records without an ID are marked deleted to hide them. A replay only updates the state.
        path = None if self.table.holds(batch) else self.table.reserve()
        updates_df = materialise(batch_df.withColumn(DELETED, ~_has_id()), path)
        self.without_id.append(
            updates_df.filter(~_has_id()).select(*_RECORD_COLUMNS), batch
        )
        self.table.upsert(updates_df, batch, stored_in=path)


class ResendFilter(UnifiedPaymentJob):
    """Deduplicates by method, transaction ID and status, appending first occurrences to ``table``.

    Records without an ID are always kept. A batch that is out of ``seq`` order raises `OutOfOrder`,
    because it could contain an earlier occurrence of a record that has already been emitted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/table")

    def transform(self, *streams: DataFrame) -> DataFrame:
        records_df = super().transform(*streams)
        # dropDuplicates would keep an arbitrary duplicate in a batch and shuffle them all to one task.
        deduplicated_df = (
            records_df.filter(_has_id())
            .groupBy(*TRANSACTION_KEY, "status")
            .agg(
                F.min(F.struct("seq", "user_id", "amount", "record_ts")).alias("first")
            )
            .select(*TRANSACTION_KEY, "status", "first.*")
        )
        record = F.struct(*_RECORD_COLUMNS)
        record_without_id = F.when(~_has_id(), record).alias("passes")
        arrivals_df = records_df.select("payment_method", "seq", record_without_id)
        return union_all(arrivals_df, deduplicated_df.select(record.alias("passes")))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        staged = IntermediateTable(batch_df, **ArrivalOrderTracker.measures())
        previous_marks = ArrivalOrderTracker(self.spark, self.checkpoint).admit(
            batch, staged.measures
        )
        candidates_df = staged.rows.filter("passes IS NOT NULL").select("passes.*")
        is_new = F.coalesce(
            F.col("seq") > high_water_mark_for_method(previous_marks), F.lit(True)
        )
        self.table.append(candidates_df.filter(is_new), batch)


class PendingTimeouts(UnifiedPaymentJob):
    """Maintains a table of transactions that stayed ``PENDING`` for longer than ``timeout``.

    Deadlines are compared with each method's ``record_ts`` high-water mark. ``waiting`` holds all
    unresolved transactions, which are added to ``table`` once overdue. A late-arriving outcome
    timestamped at or before the deadline removes the transaction from both.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = 15 * MINUTE
    ):
        super().__init__(spark, folder)
        self.patience = timeout
        self.waiting = Table(spark, f"{folder}/waiting", key=TRANSACTION_KEY)
        self.table = Table(spark, f"{folder}/table", key=TRANSACTION_KEY)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return (
            super()
            .transform(*streams)
            .groupBy(*TRANSACTION_KEY)
            .agg(*pending_period_aggregates(), F.max("record_ts").alias("newest_ts"))
            .withColumn("deadline", shift_timestamp("pending_since", self.patience))
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        observation = Observation()
        max_ts_exprs = max_per_method(F.unix_micros("newest_ts"))
        resolved_in_time = F.coalesce(
            F.col("decided_at") <= F.col("deadline"), F.lit(False)
        )
        # Materialise instead of caching: a batch referenced twice in one plan can miss the cache,
        # which would update the state store a second time.
        updates_df = materialise(
            batch_df.observe(
                observation,
                *(expr.alias(method) for method, expr in max_ts_exprs.items()),
            )
            .filter(_has_id() & F.col("pending_since").isNotNull())
            .select(
                *TRANSACTION_KEY,
                "pending_since",
                "deadline",
                resolved_in_time.alias(DELETED),
            )
        )
        previous_marks = self.table.latest().progress
        current_marks = advance_high_water_marks(previous_marks, observation.get)

        self.waiting.upsert(updates_df, batch)
        unreported_df = (
            self.waiting.read()
            .filter(~_is_overdue(previous_marks))
            .join(updates_df, list(TRANSACTION_KEY), "left_anti")
        )
        self.table.upsert(
            union_all(updates_df, unreported_df).filter(_is_overdue(current_marks)),
            batch,
            current_marks,
        )


def stream_payment_state_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive into a table of each transaction's latest state."""
    job = LatestStates(spark, folder or run_folder(spark, "latest-states"))
    replay_archive(job, data_dir, deliveries, *_DETAIL_COLUMNS)
    return job.table.read()


def stream_dedup_payments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive into a deduplicated sink, preserving status updates."""
    job = ResendFilter(spark, folder or run_folder(spark, "resend-filter"))
    replay_archive(job, data_dir, deliveries, *_DETAIL_COLUMNS)
    return job.table.read()


def stream_pending_timeouts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive into a table of payments left pending for over fifteen minutes."""
    job = PendingTimeouts(spark, folder or run_folder(spark, "pending-timeouts"))
    replay_archive(job, data_dir, deliveries, "transaction_id", "status")
    return job.table.read()


def _has_id() -> Column:
    return F.col("transaction_id").isNotNull()


def _is_overdue(high_water_marks: dict[str, int]) -> Column:
    return F.coalesce(
        F.col("deadline")
        < F.timestamp_micros(high_water_mark_for_method(high_water_marks)),
        F.lit(False),
    )
