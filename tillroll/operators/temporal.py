"""As-of and time-range joins that avoid row explosion.

Events and query rows are unioned into one timeline per key, and a running sum gives the result for
each query row. This costs one shuffle, regardless of how many events a row matches.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import to_micros, time_literal
from tillroll.operators.ordered import (
    SlicedWindowFunction,
    last_non_null,
    running_sum,
    scan,
)


def get_time_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max timestamps as literals, to allow predicate pushdown."""
    start, end = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return time_literal(start), time_literal(end)


def sums_as_of(
    requests: DataFrame,
    payments: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add to each request the sum of each value over its key's payments as of ``requested_at``."""
    events = payments.select(
        *keys,
        F.unix_micros("record_ts").alias("_at"),
        F.col("seq").alias("_tie"),
        *(value.alias(f"_{name}") for name, value in values.items()),
    )
    sums = {name: running_sum(F.coalesce(f"_{name}", F.lit(0))) for name in values}
    return _answer(
        requests, F.unix_micros("requested_at"), "request_id", events, keys, sums
    )


def count_trailing(
    df: DataFrame, payments: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``matches``: the key's payment count in ``(record_ts - duration, record_ts]``."""
    event_time = F.unix_micros("record_ts")
    events = _window_boundary_events(payments, keys, event_time, to_micros(duration))
    return _answer(
        df, event_time, "seq", events, keys, {"matches": _running_window_count()}
    )


def count_upcoming(
    df: DataFrame, payments: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``matches``: the key's payment count in ``[record_ts, record_ts + duration]``.

    Also adds ``next_ts``, the first payment time at or after ``record_ts``, even beyond that range.
    """
    negated_time = -F.unix_micros("record_ts")
    events = _window_boundary_events(
        payments, keys, negated_time, to_micros(duration) + 1
    )
    entry_ts = F.when(F.col("_change") > 0, F.timestamp_micros(-F.col("_at")))
    funcs = {"matches": _running_window_count(), "next_ts": last_non_null(entry_ts)}
    return _answer(df, negated_time, "seq", events, keys, funcs)


def _window_boundary_events(
    payments: DataFrame, keys: Sequence[str], event_time: Column, duration_micros: int
) -> DataFrame:
    deltas = F.array(
        F.struct(event_time.alias("_at"), F.lit(1).alias("_change")),
        F.struct(
            (event_time + duration_micros).alias("_at"), F.lit(-1).alias("_change")
        ),
    )
    return payments.select(*keys, F.col("seq").alias("_tie"), F.inline(deltas))


def _running_window_count() -> SlicedWindowFunction:
    return running_sum(F.coalesce("_change", F.lit(0)))


def _answer(
    df: DataFrame,
    as_of: Column,
    tiebreaker: str,
    events: DataFrame,
    keys: Sequence[str],
    funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Evaluate the window functions over ``events`` up to and including each row's ``as_of`` time.

    The tiebreaker does not affect the result; it only allows a hot timestamp to be sliced too.
    """
    queries = df.withColumns(
        {"_at": as_of, "_asks": F.lit(True), "_tie": F.col(tiebreaker)}
    )
    combined = queries.unionByName(
        events.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    result = scan(combined, keys, ["_at", "_asks", "_tie"], **funcs)
    return result.filter("_asks").select(*df.columns, *funcs)
