"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import at, write_tables
from tests.compare import collect_sorted_tuples
from tillroll.plans.accounts.settlement import daily_settlement
from tillroll.plans.declines.sequels import dead_letter_recovery, decline_streaks
from tillroll.plans.feeds.audit import feed_partition_load
from tillroll.plans.quality.repeats import double_charge_suspects
from tillroll.plans.transactions.horizons import (
    pending_timeout_tradeoff,
    resend_memory_tradeoff,
)
from tillroll.plans.volume.series import payment_volume_rollup
from tillroll.plans.volume.silences import method_silence_gaps


def paid(
    time: str,
    transaction_id: str | None = None,
    status: str | None = "SUCCESS",
    **overrides,
) -> dict:
    defaults = {"user_id": "u", "amount": 5.0, "card_number": "XXXX-1234"}
    return {
        "record_ts": at(time),
        "transaction_id": transaction_id,
        "status": status,
        **defaults,
        **overrides,
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, card_rows=(), gpay_rows=(), **options):
        data_dir = write_tables(
            tmp_path, card_transactions=card_rows, gpay_transactions=gpay_rows
        )
        return job(spark, data_dir, **options)

    return run_report


def test_decline_is_recovered_by_same_amount_within_ten_minutes(report):
    card_rows = [
        paid("01:00", "just in time", "FAILED"),
        paid("01:00"),
        paid("01:05", amount=6.0),
        paid("02:00", "too late", "FAILED"),
        paid("02:10:01"),
        paid("02:10", "nobody's", "FAILED", user_id=None),
    ]
    result_df = report(dead_letter_recovery, card_rows, [paid("01:10")])
    assert collect_sorted_tuples(
        result_df, "transaction_id", "recovered_method", "recovered_ts"
    ) == [
        ("just in time", "GPAY", at("01:10")),
        ("nobody's", None, None),
        ("too late", None, None),
    ]


def test_double_charge_requires_new_id_and_same_card_within_one_minute(report):
    card_rows = [
        paid("00:00", "a"),
        paid("00:00:30", "a"),
        paid("00:01", "b"),
        paid("00:01:10", "declined", "FAILED"),
        paid("00:01:20", "other card", card_number="XXXX-9999"),
        paid("00:02:01", "c"),
    ]
    columns = ("transaction_id", "previous_transaction_id", "previous_ts")
    assert collect_sorted_tuples(
        report(double_charge_suspects, card_rows), *columns
    ) == [("b", "a", at("00:00"))]


def test_rollup_counts_user_once_across_payment_methods(report):
    card_rows = [
        paid("00:10", amount=1.005),
        paid("01:10"),
        paid("01:20", None, "FAILED", user_id="v"),
    ]
    rollup_df = report(
        payment_volume_rollup, card_rows, [paid("01:30"), paid("01:40", user_id=None)]
    )
    assert collect_sorted_tuples(
        rollup_df.filter("payment_method = 'ALL'").drop("payment_method")
    ) == [
        ("day", at("00:00"), 5, 1, Decimal("16.01"), 1),
        ("hour", at("00:00"), 1, 0, Decimal("1.01"), 1),
        ("hour", at("01:00"), 4, 1, 15, 1),
        ("month", at("00:00"), 5, 1, Decimal("16.01"), 1),
    ]


def test_settlement_counts_transaction_once_on_date_of_latest_state(report):
    card_rows = [
        paid("23:59", "a", "PENDING"),
        paid("00:00", "a", record_ts=at("00:01", day=2)),
        *(paid("10:00", "b"), paid("10:00", "b"), paid("11:00", "b", "REVERSED")),
        *[paid("12:00", None, "failed")] * 2,
    ]
    assert collect_sorted_tuples(
        report(daily_settlement, card_rows).drop("payment_method")
    ) == [
        (date(2024, 1, 1), "reversed", 1, 3, 5),
        (date(2024, 1, 1), "unclear", 2, 2, 10),
        (date(2024, 1, 2), "settled", 1, 2, 5),
    ]


def test_partition_load_counts_null_keys_and_keys_spanning_partitions(spark, tmp_path):
    partition_key_pairs = [(0, "a"), (0, "a"), (0, "b"), (1, "b"), (1, None), (1, None)]
    feed_rows = [
        {"topic_partition": partition, "record_key": key}
        for partition, key in partition_key_pairs
    ]
    assert collect_sorted_tuples(
        feed_partition_load(spark, write_tables(tmp_path, card_feed=feed_rows))
    ) == [
        ("CARD", 0, 3, 2, 2, 0, 1),
        ("CARD", 1, 3, 1, 1, 2, 1),
    ]


def test_short_pending_timeout_causes_false_alarms(report):
    card_rows = [paid("00:00", transaction_id, "PENDING") for transaction_id in "abc"]
    card_rows += [
        paid("00:05", "a"),
        paid("00:05:01", "b", "FAILED"),
        paid("00:01", "never pending"),
    ]
    assert collect_sorted_tuples(
        report(pending_timeout_tradeoff, card_rows, minutes=[5, 15])
    ) == [
        ("CARD", 5, 3, 1, 1, 1),
        ("CARD", 15, 3, 2, 0, 1),
    ]


def test_short_deduplication_window_misses_late_duplicates(report):
    card_rows = [
        paid("00:00:30", "a"),
        paid("00:00:30", "a"),
        paid("00:02", "b"),
        paid("00:00:30", "a"),
    ]
    result_df = report(
        resend_memory_tradeoff,
        [*card_rows, paid("00:03", "a", "REVERSED")],
        minutes=[1, 5],
    )
    assert collect_sorted_tuples(result_df) == [("CARD", 1, 2, 1), ("CARD", 5, 2, 0)]


def test_decline_streaks_are_numbered_and_end_at_next_accepted_payment(report):
    statuses = ["FAILED" if char == "x" else None for char in "xxx.xx..xxxx"]
    card_rows = [
        paid(f"00:{minute:02}", None, status) for minute, status in enumerate(statuses)
    ]
    assert collect_sorted_tuples(report(decline_streaks, card_rows)) == [
        ("u", 1, 3, at("00:00"), at("00:02"), at("00:03")),
        ("u", 2, 4, at("00:08"), at("00:11"), None),
    ]


def test_inactivity_gap_counts_other_method_payments_with_exclusive_bounds(report):
    gpay_rows = [
        paid(f"00:{minute:02}") for minute in (1, 2, 3, 7, 11, 15, 19, 21, 22, 23)
    ]
    gaps_df = report(method_silence_gaps, [paid("00:02"), paid("00:22")], gpay_rows)
    assert collect_sorted_tuples(gaps_df) == [("CARD", at("00:02"), at("00:22"), 6)]
