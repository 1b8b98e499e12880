"""Tests for the total-amount and transaction-count lookups, both on demand and streaming."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from math import inf

import pytest
from pyspark.sql import functions as F

from tests.builders import StreamInputDir, at, make_dataframe, record
from tests.compare import collect_rows, sql_rows, collect_sorted_tuples
from tillroll.operators.aggregates import method_totals, window_counts
from tillroll.plans.lookups.current import total_amount, tx_count
from tillroll.schemas import LOOKUP_REQUESTS_SCHEMA, RAW_FEED_SCHEMA
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import Table, TableNotReady
from tillroll.streaming.application.live_lookups import LiveLookups, stream_live_lookups
from tillroll.streaming.application.payments import PaymentApplication


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Outputs:
    """Write totals and counts for one card payment per minute from 00:00 to 00:12, plus one now."""
    event_times = [*(at(f"00:{minute:02}") for minute in range(13)), datetime.now(UTC)]
    payments_df = make_dataframe(
        spark, ({"record_ts": event_time} for event_time in event_times)
    )
    outputs = Outputs.under(spark, str(tmp_path_factory.mktemp("tables")))
    outputs.totals.replace(method_totals(payments_df))
    outputs.counts.replace(window_counts(payments_df))
    return outputs


def test_tx_count_defaults_to_current_time(tables):
    assert list(tx_count(tables.counts, "CARD").first().windows.values()) == [1]


@pytest.mark.parametrize(
    ("typed", "answer"),
    [("card", ("CARD", 14.0)), ("cash", ("CASH", 0)), ("card ", ("CARD ", 0))],
)
def test_total_amount_for_requested_method(tables, typed, answer):
    assert collect_sorted_tuples(
        total_amount(tables.totals, typed), "method", "totalAmount"
    ) == [answer]


@pytest.mark.parametrize(
    ("method", "now", "minutes"),
    [
        ("card", "00:11", range(1, 12)),
        ("card", "00:11:30", range(2, 12)),
        ("cash", "00:11", []),
    ],
)
def test_tx_count_range_is_inclusive_and_sorted_oldest_first(
    tables, method, now, minutes
):
    response_df = tx_count(tables.counts, method, at(now).replace(tzinfo=UTC))
    windows = json.loads(response_df.select(F.to_json("windows")).first()[0])
    assert list(windows.items()) == [
        (f"2024-01-01T00:{minute:02}:00Z", 1) for minute in minutes
    ]


def test_lookups_raise_not_ready_for_unwritten_tables(spark, tmp_path):
    outputs = Outputs.under(spark, str(tmp_path))
    with pytest.raises(TableNotReady):
        total_amount(outputs.totals, "card")
    with pytest.raises(TableNotReady):
        tx_count(outputs.counts, "card")


def test_live_lookups_return_not_ready_until_table_exists(spark, tmp_path):
    outputs = Outputs.under(spark, str(tmp_path))
    requests = StreamInputDir(spark, tmp_path / "requests", LOOKUP_REQUESTS_SCHEMA)
    lookup_job = LiveLookups(spark, str(tmp_path), outputs)
    base_request = {
        "endpoint": "total-amount",
        "requested_method": "card",
        "requested_at": at("00:00"),
    }

    lookup_job.catch_up(requests.drop({"request_id": 1, **base_request}))
    outputs.totals.replace(method_totals(make_dataframe(spark, [{"amount": 5.0}])))
    lookup_job.catch_up(requests.drop({"request_id": 2, **base_request}))
    responses = collect_sorted_tuples(
        lookup_job.answers.read(), "request_id", "state", "total_amount"
    )
    assert responses == [(1, "not_ready", None), (2, "ok", 5.0)]


def test_live_lookups_read_last_committed_version_during_batch_write(spark, tmp_path):
    card_feed, gpay_feed = (
        StreamInputDir(spark, tmp_path / name, RAW_FEED_SCHEMA)
        for name in ("card", "gpay")
    )
    requests = StreamInputDir(spark, tmp_path / "requests", LOOKUP_REQUESTS_SCHEMA)
    lookup_job = LiveLookups(
        spark, f"{tmp_path}/answerer", Outputs.under(spark, str(tmp_path))
    )
    base_request = {
        "endpoint": "total-amount",
        "requested_method": "card",
        "requested_at": at("00:00"),
    }

    class LookupBeforeCommitTable(Table):
        def stage(self, df):
            staged = super().stage(df)
            lookup_job.catch_up(
                requests.drop({"request_id": self.latest().version, **base_request})
            )
            return staged

    outputs = Outputs(totals=LookupBeforeCommitTable(spark, f"{tmp_path}/totals"))
    for amount in (5, 7):
        card_feed.drop(record(amount=amount))
        PaymentApplication(spark, str(tmp_path), outputs).catch_up(
            card_feed.stream, gpay_feed.stream
        )
    lookup_job.catch_up(requests.drop({"request_id": 2, **base_request}))
    responses = collect_sorted_tuples(
        lookup_job.answers.read(), "request_id", "total_amount"
    )
    assert responses == [(0, None), (1, 5), (2, 12)]


def test_live_lookups_match_payments_processed_at_request_time(spark, awkward_dir):
    responses = collect_rows(stream_live_lookups(spark, awkward_dir))
    day_starts_query = (
        "SELECT record_ts::DATE AS day, min(seq) AS seq FROM payments GROUP BY 1"
    )
    day_starts = sql_rows(day_starts_query, awkward_dir)
    payments = sql_rows("SELECT * FROM accepted ORDER BY window_start", awkward_dir)
    requests = sql_rows(
        "SELECT * FROM calls WHERE endpoint = lower(endpoint)", awkward_dir, "calls"
    )

    assert sorted(row["request_id"] for row in responses) == sorted(
        row["request_id"] for row in requests
    )
    assert len({row["payment_batch"] for row in responses}) >= 3
    for response in responses:
        requested_at = response["requested_at"]
        next_day_seq = min(
            (row["seq"] for row in day_starts if row["day"] > requested_at.date()),
            default=inf,
        )
        method_payments = [
            row
            for row in payments
            if row["payment_method"] == response["payment_method"]
        ]
        processed_payments = [
            row for row in method_payments if row["seq"] < next_day_seq
        ]
        assert (response["state"] == "ok") == (
            next_day_seq > min(row["seq"] for row in day_starts)
        )
        if response["state"] == "not_ready":
            assert response["total_amount"] is response["windows_json"] is None
        elif response["endpoint"] == "total-amount":
            assert response["total_amount"] == pytest.approx(
                sum(row["amount"] for row in processed_payments)
            )
        else:
            expected_windows = Counter(
                f"{row['window_start'].isoformat()}Z"
                for row in processed_payments
                if not row["is_late"]
                and requested_at - timedelta(minutes=10)
                <= row["window_start"]
                <= requested_at
            )
            assert response["windows_json"] == json.dumps(
                expected_windows, separators=(",", ":")
            )
