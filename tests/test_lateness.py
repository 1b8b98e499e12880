"""Tests for late-record detection, where each record can advance stream time and close a window."""

import random
from datetime import timedelta

import pytest

from tests.builders import at, make_dataframe
from tests.compare import collect_sorted_tuples
from tillroll.operators.aggregates import window_counts
from tillroll.operators.lateness import mark_late, on_time_counts, with_clock
from tillroll.operators.updates import add_running_metrics

ARRIVALS = [
    "00:00:10",
    "00:00:59.999",
    "00:00:30",
    "00:01:00",
    "00:00:45",
    "00:00:50",
    "00:01:20",
]


def test_first_payment_of_next_minute_closes_window(spark):
    payments_df = make_dataframe(spark, ({"record_ts": at(time)} for time in ARRIVALS))
    assert collect_sorted_tuples(mark_late(payments_df).filter("is_late"), "seq") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_tuples(on_time_counts(payments_df)) == [
        ("CARD", at("00:00"), at("00:01"), 3),
        ("CARD", at("00:01"), at("00:02"), 2),
    ]
    assert [row[-1] for row in collect_sorted_tuples(window_counts(payments_df))] == [
        5,
        2,
    ]


def test_stream_time_is_tracked_per_payment_method(spark):
    rows = [
        {"record_ts": at("09:00")},
        {"record_ts": at("00:00"), "payment_method": "GPAY"},
    ]
    assert mark_late(make_dataframe(spark, rows)).filter("is_late").isEmpty()
    assert collect_sorted_tuples(
        with_clock(make_dataframe(spark, rows)), "clock_ts"
    ) == [(None,), (None,)]


@pytest.mark.parametrize("length", [timedelta(minutes=1), timedelta(seconds=20)])
def test_late_flags_match_sequential_reference_for_each_grace_period(spark, length):
    rng = random.Random(3)
    event_times = [
        at("00:00") + timedelta(seconds=n - rng.randrange(400) / 2) for n in range(900)
    ]
    grace_periods = {
        f"g{n}": timedelta(seconds=s) for n, s in enumerate([0, 0.5, 7, 60, 61, 150])
    }

    expected, stream_time = [], None
    for seq, event_time in enumerate(event_times):
        window_end = event_time - (event_time - at("00:00")) % length + length
        expected.append(
            (
                seq,
                *(
                    bool(stream_time) and window_end + grace <= stream_time
                    for grace in grace_periods.values()
                ),
            )
        )
        stream_time = max(stream_time or event_time, event_time)

    payments_df = make_dataframe(
        spark, ({"record_ts": event_time} for event_time in event_times)
    )
    flagged_df = mark_late(payments_df, grace_periods, length=length)
    assert collect_sorted_tuples(flagged_df, "seq", *grace_periods) == expected


def test_running_metrics_carry_open_window_across_partitions(spark):
    # One window stays open for most of the feed, including a long run of only late payments.
    rng = random.Random(5)
    minutes = [
        *range(5),
        *rng.choices([3, 5, 5], k=600),
        *[2] * 400,
        *[5] * 200,
        6,
        5,
        6,
        7,
    ]

    expected, open_minute, count = [], -1, 0
    for seq, minute in enumerate(minutes):
        if minute > open_minute:
            open_minute, count = minute, 0
        count += minute == open_minute
        expected.append((seq, seq + 1.0, count if minute == open_minute else None))

    payments_df = make_dataframe(
        spark, ({"record_ts": at(f"00:{minute:02}")} for minute in minutes)
    )
    assert (
        collect_sorted_tuples(
            add_running_metrics(payments_df), "seq", "total_amount", "tx_count"
        )
        == expected
    )
