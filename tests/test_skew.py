"""Sliced scans and skew joins match their standard equivalents and spread hot keys across tasks."""

from itertools import groupby

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_tuples
from tillroll import catalog
from tillroll.operators import ordered
from tillroll.operators.joins import Lookup, join_skewed
from tillroll.operators.skew import (
    SAMPLES_PER_SLICE,
    find_hot_key_hashes,
    sample_for_planning,
    slice_count,
)
from tillroll.sql import build_job_sql

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build skewed rows: a third share one key, a third have a null key, half share a timestamp."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(NUM_ROWS).select(
        key.alias("key"),
        F.timestamp_seconds(F.when(row_id % 2 == 0, 50).otherwise(row_id % 97)).alias(
            "record_ts"
        ),
        F.xxhash64(row_id).alias("seq"),
        F.when(row_id % 211 < 2, row_id % 101).alias("rare"),
        (row_id % 97 < 20).alias("flag"),
    )


def test_scan_matches_window_functions(rows):
    window = Window.partitionBy("key").orderBy("record_ts", "seq")
    expected = rows.withColumns(
        {
            "position": F.count("*").over(window),
            "greatest": F.max("rare").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "known": F.last("rare", ignorenulls=True).over(window),
            "before": F.lag(F.struct("seq", "rare")).over(window),
            "after": F.lead(F.struct("rare")).over(window),
        }
    )
    actual = ordered.scan(
        rows,
        ["key"],
        ["record_ts", "seq"],
        position=ordered.running_count(),
        greatest=ordered.max_before(F.col("rare")),
        known=ordered.last_non_null(F.col("rare")),
        before=ordered.previous("seq", "rare"),
        after=ordered.next_row("rare"),
    )
    assert actual.orderBy("seq").collect() == expected.orderBy("seq").collect()


def test_slice_size_is_bounded_for_skewed_keys_and_timestamps(rows):
    timeline = ordered.Timeline(rows, ["key"], ["record_ts", "seq"])
    sizes_df = (
        timeline.scan(rows, position=ordered.running_count())
        .groupBy("key", "_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2.5 * NUM_ROWS / slice_count(
        rows.sparkSession
    )


def test_collapse_runs_merges_runs_across_slices(rows):
    expected = []
    sorted_rows = collect_sorted_tuples(rows, "key", "record_ts", "seq", "flag")
    for key, key_rows in groupby(sorted_rows, lambda row: row[0]):
        run_times = [
            [row[1] for row in run] for _, run in groupby(key_rows, lambda row: row[3])
        ]
        for run_no, (run, next_run) in enumerate(
            zip(run_times, [*run_times[1:], [None]], strict=True), 1
        ):
            expected.append((key, run_no, len(run), run[0], next_run[0]))

    runs_df = ordered.collapse_runs(
        ordered.Timeline(rows, ["key"], ["record_ts", "seq"]), rows, "flag"
    )
    assert (
        collect_sorted_tuples(
            runs_df, "key", "run_no", "run_length", "started_at", "next_at"
        )
        == expected
    )


def test_slice_count_scales_with_aqe_initial_partition_num(spark, settings):
    default_slices = slice_count(spark)
    initial_partitions = 10 * int(settings.get("spark.sql.shuffle.partitions"))
    settings.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", initial_partitions
    )
    assert slice_count(spark) == 10 * default_slices


def test_sample_size_is_independent_of_table_size(spark):
    sample = sample_for_planning(spark.range(5_000_000))
    assert len(sample) == pytest.approx(
        SAMPLES_PER_SLICE * slice_count(spark), rel=0.25
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_matches_standard_join(rows, how):
    lookup_df = rows.filter("key = 'hot' OR key LIKE '1%'").groupBy("key").count()
    assert len(find_hot_key_hashes(rows, ["key"])) == 2
    expected = rows.join(lookup_df, "key", how)
    assert collect_sorted_tuples(
        join_skewed(rows, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("limit", "is_small"), [("1MB", True), ("100b", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(rows, settings, limit, is_small):
    settings.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert Lookup.of(rows.groupBy("key").count()).is_small is is_small


@pytest.mark.parametrize("holder", ["text", "array(struct(text))", "map('name', text)"])
def test_broadcast_threshold_applies_to_uncompressed_size(spark, settings, holder):
    settings.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    text_df = spark.range(2000).select("id", F.lit("x" * 1000).alias("text"))
    lookup = Lookup.of(text_df.select("id", F.expr(holder).alias("value")))
    assert 2_000_000 < lookup.size < 2_200_000 and not lookup.is_small


@pytest.mark.parametrize(
    "name",
    [
        "daily_peak_rate",
        "decline_exposure_hops",
        "feed_strict_ingest",
        "grace_period_tradeoff",
        "linked_user_groups",
        "method_silence_gaps",
        "recent_counts_as_of",
        "recent_counts_lookup",
        "stream_card_to_gpay_fallback",
        "stream_pending_timeouts",
    ],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, awkward_dir, settings, name):
    settings.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        catalog.jobs()[name](spark, awkward_dir), build_job_sql(name), awkward_dir
    )
