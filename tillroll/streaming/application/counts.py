"""Strategies for incrementally updating the counts table and limiting its size."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.times import HOUR, MINUTE, to_micros, shift_timestamp
from tillroll.operators.aggregates import WINDOW_KEY
from tillroll.operators.lateness import on_time_counts
from tillroll.plans.upkeep.counts import EXPIRES, OPEN_MINUTES, roll_up_old_minutes
from tillroll.sources.marks import max_per_method, high_water_mark_for_method
from tillroll.sources.tables import MicroBatch, Table
from tillroll.workspace import IntermediateTable

# Maps each payment method to its latest minute window: [start in epoch microseconds, count].
OpenMinutes = dict[str, list[int]]


class CountStrategy(Protocol):
    """Interface for updating the counts table from a micro-batch."""

    def update(self, counts: Table, payments: DataFrame, batch: MicroBatch) -> None:
        """Update the counts with the accepted payments of a batch that is not yet committed."""


@dataclass(frozen=True)
class RetainingCountStrategy:
    """Retains all counts, optionally rolling up minutes older than ``fold_after`` into hours.

    Only the latest minute window of each payment method can still change. It is stored in the
    commit metadata, so a batch does not need to read the table.

    Attributes:
        shared_clock: use one watermark for both payment methods, so a payment of either closes
            the windows of both, as if they were consumed from a single partition. Payments in a
            later batch are treated as arriving later.
    """

    fold_after: timedelta | None = None
    shared_clock: bool = False

    def update(self, counts: Table, payments: DataFrame, batch: MicroBatch) -> None:
        previous = _load_open_minutes(counts)
        observation = Observation()
        metrics = (
            expr.alias(method) for method, expr in _latest_minute_per_method().items()
        )
        updates = _updated_minute_counts(payments, previous, self.shared_clock).observe(
            observation, *metrics
        )
        counts.upsert(
            updates,
            batch,
            lambda: {OPEN_MINUTES: previous | _to_open_minutes(observation.get)},
        )
        if self.fold_after and _latest_hour(_load_open_minutes(counts)) != _latest_hour(
            previous
        ):
            roll_up_old_minutes(counts.as_sole_writer(), self.fold_after)


@dataclass(frozen=True)
class ExpiringCountStrategy:
    """Moves expired minute windows to ``history``.

    A window expires once it starts more than ``retention`` before its payment method's watermark.
    The history table is written first, so every window is always in at least one table. A replayed
    batch expires the same windows, and history appends are idempotent per batch.
    """

    history: Table
    retention: timedelta

    def __post_init__(self):
        if self.retention < MINUTE:
            raise ValueError(
                "With a retention of under a minute, the open minute would expire"
            )

    def update(self, counts: Table, payments: DataFrame, batch: MicroBatch) -> None:
        previous = _load_open_minutes(counts)
        stored_counts = counts.read_if_ready()
        updates = IntermediateTable(
            _updated_minute_counts(payments, previous), **_latest_minute_per_method()
        )
        windows = updates.rows
        if stored_counts is not None:
            windows = windows.unionByName(
                stored_counts.join(windows, list(WINDOW_KEY), "left_anti")
            )

        watermarks = counts.latest().progress.get(EXPIRES, {})
        new_watermark = F.greatest(
            F.max(F.unix_micros("record_ts")), high_water_mark_for_method(watermarks)
        )
        watermarks = watermarks | dict(
            payments.groupBy("payment_method").agg(new_watermark).collect()
        )
        cutoff = shift_timestamp(
            F.timestamp_micros(high_water_mark_for_method(watermarks)), -self.retention
        )
        is_expired = F.col("window_start") < cutoff
        self.history.append(windows.filter(is_expired), batch)
        metadata = {
            OPEN_MINUTES: previous | _to_open_minutes(updates.measures),
            EXPIRES: watermarks,
        }
        counts.replace(
            windows.filter(~is_expired), batch, counts.latest().progress | metadata
        )


def _load_open_minutes(counts: Table) -> OpenMinutes:
    """Load open windows from commit metadata, or from the table after a backfill or repair."""
    commit = counts.latest()
    if not commit.version or commit.progress.get(OPEN_MINUTES) is not None:
        return commit.progress.get(OPEN_MINUTES, {})
    agg_exprs = (
        expr.alias(method) for method, expr in _latest_minute_per_method().items()
    )
    return _to_open_minutes(counts.read(commit).agg(*agg_exprs).first().asDict())


def _updated_minute_counts(
    payments: DataFrame, previous: OpenMinutes, shared_watermark: bool = False
) -> DataFrame:
    """Return the updated count for each minute window affected by the payments."""
    open_start = high_water_mark_for_method(
        {method: start for method, (start, _) in previous.items()}
    )
    open_count = high_water_mark_for_method(
        {method: count for method, (_, count) in previous.items()}
    )
    start = F.unix_micros("window_start")
    previous_count = F.when(start == open_start, open_count).otherwise(0)
    watermark = (
        F.lit(max(previous.values(), default=[None])[0])
        if shared_watermark
        else open_start
    )
    on_time = on_time_counts(
        payments, clock_per=[] if shared_watermark else ["payment_method"]
    )
    open_windows = on_time.filter(watermark.isNull() | (start >= watermark))
    return open_windows.withColumn("tx_count", F.col("tx_count") + previous_count)


def _latest_minute_per_method() -> dict[str, Column]:
    return max_per_method(F.array(F.unix_micros("window_start"), "tx_count"))


def _to_open_minutes(latest_by_method: dict) -> OpenMinutes:
    return {
        method: list(minute) for method, minute in latest_by_method.items() if minute
    }


def _latest_hour(open_minutes: OpenMinutes) -> int | None:
    return max(
        (start // to_micros(HOUR) for start, _ in open_minutes.values()), default=None
    )
