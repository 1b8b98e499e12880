"""Skew-tolerant window functions: running sums, running maxima and lag/lead per key.

A standard window sends all rows of a key to one task, and here a key is often an entire payment
method or a very active user. Hot keys are therefore split into slices of consecutive rows. The
window runs within each slice, a small aggregation summarises each slice, and the contribution of
the other slices is joined back. The result matches the standard window for any slice boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tillroll.operators import skew

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the steps needed to compute it per slice.

    Attributes:
        within: computes the function over the rows of one slice.
        summary: aggregates a whole slice, given its sort key.
        across: computes the contribution of the key's other slices from their summaries.
        merge: combines the results of ``within`` and ``across`` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_through_current(window)),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(_before_current(window)),
        merge=lambda local, prior: local + F.coalesce(prior, F.lit(0)),
    )


def running_count() -> SlicedWindowFunction:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over all preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_before_current(window)),
        summary=lambda _: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(_before_current(window)),
        merge=F.greatest,
    )


def first_value(value: Column) -> SlicedWindowFunction:
    """Return the value from the key's first row. The value must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.first(value).over(_through_current(window)),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first, window: F.first(first).over(_before_current(window)),
        merge=lambda local, prior: F.coalesce(prior, local),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _through_current(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _before_current(window)
        ),
    )


def previous(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, or null for a key's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


class Timeline:
    """A per-key row ordering, with the slice boundaries of its hot keys.

    Args:
        like: the DataFrame sampled to choose the boundaries. Any cheap table with a similar key
            distribution works, since a row's slice depends only on its key and sort columns.
        keys: the columns that a standard window would partition by.
        order_by: ascending sort columns, which must be non-null and jointly unique within a key.
            Supported types are timestamp, integer, double, boolean and string.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        sort_cols = [F.xxhash64(*keys).alias("key_hash")]
        for name in order_by:
            is_timestamp = isinstance(like.schema[name].dataType, TimestampType)
            sort_cols.append(
                F.unix_micros(name).alias(name) if is_timestamp else F.col(name)
            )
        sort_keys = like.select(*sort_cols)

        step, self._cuts = skew.SAMPLES_PER_SLICE, []
        for _, samples in groupby(
            sorted(skew.sample_for_planning(sort_keys)), lambda row: row.key_hash
        ):
            self._cuts += [row.asDict() for row in list(samples)[step::step]]
        self._is_hot = F.xxhash64(*keys).isin(
            {boundary["key_hash"] for boundary in self._cuts}
        )
        self._place_type = sort_keys.schema.toNullable()
        self._place = F.when(self._is_hot, F.struct(*sort_cols).cast(self._place_type))

    def scan(self, df: DataFrame, **funcs: SlicedWindowFunction) -> DataFrame:
        """Add a column per window function. Keep the slice column so later scans skip a shuffle."""
        if not self._cuts:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: func.within(key_window) for name, func in funcs.items()}
            )

        if SLICE_COLUMN not in df.columns:
            df = self.sliced(df)
        slice_key = [*self._keys, SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self._order)
        partials = df.withColumns(
            {name: func.within(slice_window) for name, func in funcs.items()}
        )

        # Safe to broadcast: one row per slice of a hot key. That is at most twice the number of
        # boundaries, which is bounded by MAX_SLICES.
        carryover = F.broadcast(self._carried(df.filter(self._is_hot), funcs))
        join_cond = [
            F.col(name).eqNullSafe(F.col("_carried")[name]) for name in slice_key
        ]
        merged = {
            name: func.merge(F.col(name), F.col("_carried")[name])
            for name, func in funcs.items()
        }
        return (
            partials.join(carryover, join_cond, "left")
            .withColumns(merged)
            .drop("_carried")
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: the number of boundaries at or before a hot key's row, otherwise 0.

        Uses binary search. Each step is a separate projection, which keeps the search in generated
        code, and embeds as a literal only the boundaries that it may need to compare against.
        """
        df = df.withColumns({"_place": self._place, SLICE_COLUMN: F.lit(0)})
        slice_id = F.col(SLICE_COLUMN)
        for bit in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << bit
            boundaries_json = F.lit(json.dumps(self._cuts[stride - 1 :: 2 * stride]))
            boundaries = F.from_json(boundaries_json, ArrayType(self._place_type))
            in_upper_half = F.get(boundaries, F.shiftright(slice_id, bit + 1)) <= F.col(
                "_place"
            )
            new_slice_id = F.when(in_upper_half, slice_id.bitwiseOR(stride)).otherwise(
                slice_id
            )
            df = df.withColumn(SLICE_COLUMN, new_slice_id)
        return df.drop("_place")

    def _carried(
        self, hot_df: DataFrame, funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = hot_df.groupBy(*self._keys, SLICE_COLUMN).agg(
            *(func.summary(sort_key).alias(name) for name, func in funcs.items())
        )
        window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        carryover = (
            func.across(F.col(name), window).alias(name) for name, func in funcs.items()
        )
        return summaries.select(
            F.struct(*self._keys, SLICE_COLUMN, *carryover).alias("_carried")
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **funcs: SlicedWindowFunction
) -> DataFrame:
    """Add a column per window function, computed per key in ``order_by`` order. See `Timeline`."""
    return Timeline(df, keys, order_by).scan(df, **funcs).drop(SLICE_COLUMN)


def collapse_runs(timeline: Timeline, df: DataFrame, column: str) -> DataFrame:
    """Collapse each run of consecutive equal ``column`` values (null-safe) to its last row.

    Adds ``run_no`` (1-based), ``run_length``, ``started_at`` (the run's first ``record_ts``) and
    ``next_at`` (the first ``record_ts`` after the run, null for the last run).
    """
    with_next = timeline.scan(
        df,
        _position=running_count(),
        _after=next_row(column, "record_ts"),
        _first_ts=first_value(F.col("record_ts")),
    )
    next_record = F.col("_after")
    run_ends = with_next.filter(
        next_record.isNull() | ~next_record[column].eqNullSafe(F.col(column))
    )
    runs = timeline.scan(
        run_ends.withColumn("next_at", next_record["record_ts"]),
        run_no=running_count(),
        _earlier=previous("_position", "next_at"),
    )
    prev_run = F.col("_earlier")
    return runs.withColumns(
        {
            "run_length": F.col("_position")
            - F.coalesce(prev_run["_position"], F.lit(0)),
            "started_at": F.coalesce(prev_run["next_at"], F.col("_first_ts")),
        }
    ).drop("_position", "_after", "_first_ts", "_earlier")


def _adjacent_row(
    row: Column, offset_func: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: offset_func(row).over(window),
        summary=lambda sort_key: boundary_agg(row, sort_key),
        across=lambda boundary_row, window: offset_func(boundary_row).over(window),
    )


def _through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
