"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import StreamInputDir, at
from tests.compare import assert_matches_sql, sql_rows, collect_sorted_tuples
from tillroll.schemas import UNIFIED_PAYMENTS_SCHEMA
from tillroll.sources.tables import Table
from tillroll.sql import build_job_sql
from tillroll.streaming.job import StreamJob
from tillroll.streaming.replay import read_unified_archives, replay
from tillroll.streaming.transactions.tracking import (
    LatestStates,
    PendingTimeouts,
    ResendFilter,
)
from tillroll.streaming.users.patterns import CardToGpayFallback, VelocityAlerts
from tillroll.streaming.users.sessions import UserSessions
from tillroll.streaming.users.totals import UserTotals
from tillroll.streaming.windows.aggregates import (
    CountsWithGrace,
    DeclineAlerts,
    SlidingTotals,
)


@pytest.fixture
def deliver(spark, tmp_path, settings):
    """Return a function that starts a job and processes the given rows as one micro-batch.

    With ``crash``, the job first fails after writing the batch, forcing a replay on restart.
    """
    settings.set("spark.sql.shuffle.partitions", "2")
    card, gpay = (
        StreamInputDir(spark, tmp_path / name, UNIFIED_PAYMENTS_SCHEMA)
        for name in ("card", "gpay")
    )

    def run_batch(
        job_type: type[StreamJob], *rows: dict, crash: bool = False, **options
    ) -> StreamJob:
        for row in rows:
            (gpay if row.get("payment_method") == "GPAY" else card).drop(row)

        class CrashingJob(job_type):
            def write(self, *args):
                super().write(*args)
                raise OSError("power cut")

        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                CrashingJob(spark, str(tmp_path), **options).catch_up(
                    card.stream, gpay.stream
                )
        job = job_type(spark, str(tmp_path), **options)
        job.catch_up(card.stream, gpay.stream)
        return job

    return run_batch


def payment(time: str, status: str | None = "SUCCESS", **more) -> dict:
    return {
        "record_ts": at(time),
        "status": status,
        "user_id": "u",
        "transaction_id": "t",
        **more,
    }


def test_user_totals_resume_after_replay(deliver):
    deliver(
        UserTotals, payment("01:00", amount=0.1), payment("02:00", "FAILED"), crash=True
    )
    job = deliver(UserTotals, payment("00:00", amount=0.2))
    assert collect_sorted_tuples(job.table.read()) == [
        ("u", "CARD", 2, Decimal("0.30"), at("01:00"))
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, deliver
):
    original_conf = spark.conf.getAll
    deliver(UserTotals, payment("00:00"))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_record_does_not_overwrite_newer_state(deliver):
    deliver(
        LatestStates,
        payment("00:05"),
        payment("00:06", transaction_id=None),
        crash=True,
    )
    job = deliver(LatestStates, payment("00:01", "PENDING"))
    assert collect_sorted_tuples(job.table.read(), "status", "records_seen") == [
        ("SUCCESS", 2)
    ]
    assert collect_sorted_tuples(job.without_id.read(), "seq") == [(1,)]


def test_latest_states_writes_each_batch_once(spark, deliver, monkeypatch):
    written_counts = []

    def make_write_spy(original_write):
        def spy_write(writer, path, **options):
            original_write(writer, path, **options)
            written_counts.append(
                spark.read.parquet(path).filter("transaction_id IS NOT NULL").count()
            )

        return spy_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_write_spy(getattr(DataFrameWriter, method))
        )
    job = deliver(
        LatestStates,
        *(payment("00:00", transaction_id=tx_id) for tx_id in ("a", "b", None)),
    )
    assert sum(written_counts) == job.table.read().count() == 2


def test_latest_states_keeps_duplicates_and_separates_empty_from_null_ids(deliver):
    null_id = payment("00:00", seq=1, transaction_id=None)
    empty_id = payment("00:01", None, seq=2, transaction_id="", user_id=None)
    deliver(LatestStates, null_id, null_id, empty_id, empty_id, crash=True)
    deliver(LatestStates, null_id)
    job = deliver(
        LatestStates, payment("00:00", transaction_id=""), payment("00:02"), null_id
    )

    assert collect_sorted_tuples(job.without_id.read(), "seq") == [(1,)] * 4
    assert not job.table.unused_folders()
    expected = [
        ("CARD", "", 2, None, 1.0, None, at("00:01"), 3),
        ("CARD", "t", 6, "u", 1.0, "SUCCESS", at("00:02"), 1),
    ]
    assert collect_sorted_tuples(job.table.read()) == expected
    assert (
        collect_sorted_tuples(Table.open(job.spark, job.table.path).read()) == expected
    )
    job.table.as_sole_writer().compact()
    assert collect_sorted_tuples(job.table.read()) == expected


def test_uncommitted_states_are_applied_once_after_restart(deliver, monkeypatch):
    def fail_upsert(*_, **__):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", fail_upsert)
        deliver(LatestStates, payment("00:00"), payment("00:01", transaction_id=None))
    job = deliver(LatestStates)
    assert collect_sorted_tuples(job.table.read(), "seq", "records_seen") == [(0, 1)]
    assert collect_sorted_tuples(job.without_id.read(), "seq") == [(1,)]


def test_deduplicator_drops_duplicates_and_keeps_status_updates(deliver):
    null_id = payment("00:00", transaction_id=None)
    deliver(
        ResendFilter,
        payment("00:00", None),
        payment("00:00", None),
        null_id,
        crash=True,
    )
    job = deliver(
        ResendFilter, payment("00:01", None), payment("00:01", "FAILED"), null_id
    )
    assert collect_sorted_tuples(job.table.read(), "seq") == [(0,), (2,), (4,), (5,)]
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        deliver(
            ResendFilter, payment("00:02", "FAILED", seq=-2), payment("00:02", seq=-1)
        )
    assert job.table.read().count() == 4


def test_timeout_is_emitted_after_deadline_and_retracted_by_late_outcome(deliver):
    def run_timeouts_batch(*rows: dict, **options) -> list[tuple]:
        return collect_sorted_tuples(
            deliver(PendingTimeouts, *rows, **options).table.read()
        )

    assert (
        run_timeouts_batch(
            payment("00:00", "PENDING"), payment("00:15", transaction_id=None)
        )
        == []
    )
    expected = [("CARD", "t", at("00:00"), at("00:15"))]
    assert (
        run_timeouts_batch(payment("00:15:01", transaction_id=None), crash=True)
        == expected
    )
    assert run_timeouts_batch(payment("00:15", "FAILED")) == []


def test_late_payment_merges_two_sessions(deliver):
    job = deliver(
        UserSessions, payment("01:00"), payment("02:00"), payment("02:30:00.000001")
    )
    assert job.table.read().count() == 3
    job = deliver(
        UserSessions, payment("01:30", "FAILED"), payment("00:45"), crash=True
    )
    assert collect_sorted_tuples(
        job.table.read(), "session_start", "last_ts", "payments", "declined"
    ) == [
        (at("00:45"), at("02:00"), 4, 1),
        (at("02:30:00.000001"), at("02:30:00.000001"), 1, 0),
    ]


def test_late_payment_triggers_velocity_alerts_for_earlier_arrivals(deliver):
    times = ["00:59:10", "00:59:50", "01:00:00", "01:00:05", "01:00:10"]
    assert deliver(VelocityAlerts, *map(payment, times)).table.read().isEmpty()
    job = deliver(
        VelocityAlerts, payment("00:59:11", payment_method="GPAY"), crash=True
    )
    assert collect_sorted_tuples(job.table.read(), "seq", "attempts") == [
        (3, 5),
        (4, 5),
    ]


def test_fallback_matches_regardless_of_arrival_order(deliver):
    deliver(CardToGpayFallback, payment("00:19", payment_method="GPAY"))
    deliver(
        CardToGpayFallback, payment("00:09", "FAILED"), payment("00:08:59", "FAILED")
    )
    job = deliver(CardToGpayFallback, payment("00:18:59.5", payment_method="GPAY"))
    matches = collect_sorted_tuples(
        job.table.read(), "seq", "gpay_matches", "first_gpay_ts"
    )
    assert matches == [(0, 2, at("00:18:59.5"))]


def test_late_payments_retract_decline_alert(deliver):
    declines = [payment("00:01", "FAILED")] * 4
    job = deliver(DeclineAlerts, *declines, payment("00:09"), payment("09:00"))
    assert collect_sorted_tuples(job.table.read()) == [("CARD", at("00:00"), 5, 4, 0.8)]
    assert deliver(DeclineAlerts, *[payment("00:00")] * 5).table.read().isEmpty()


def test_sliding_totals_count_late_payment_once_after_replay(deliver):
    deliver(SlidingTotals, payment("00:01", amount=0.1), minutes=2)
    late_payments = [payment("00:00:59", amount=1.005), payment("00:01", "FAILED")]
    job = deliver(SlidingTotals, *late_payments, minutes=2, crash=True)
    assert collect_sorted_tuples(
        job.table.read(), "window_end", "tx_count", "total_amount"
    ) == [
        (at("00:01"), 1, Decimal("1.01")),
        (at("00:02"), 2, Decimal("1.11")),
        (at("00:03"), 1, Decimal("0.10")),
    ]


def test_closed_windows_are_evicted_from_state_but_remain_in_table(spark, deliver):
    grace = timedelta(minutes=5)
    deliver(
        CountsWithGrace,
        payment("00:00"),
        payment("00:05"),
        payment("00:10"),
        grace=grace,
    )
    job = deliver(CountsWithGrace, payment("00:00"), payment("00:05"), grace=grace)
    assert [row[-1] for row in collect_sorted_tuples(job.table.read())] == [1, 2, 1]
    assert spark.read.format("statestore").load(f"{job.folder}/checkpoint").count() == 2


def test_payments_within_grace_period_are_always_counted(spark, tmp_path, awkward_dir):
    job = CountsWithGrace(spark, str(tmp_path))
    replay(job, read_unified_archives(spark, awkward_dir, "status"), deliveries=5)
    counts_by_window = {
        row[:2]: row[-1] for row in collect_sorted_tuples(job.table.read())
    }
    bounds = sql_rows(
        """
        SELECT payment_method, window_start, count(*) AS most,
               count(*) FILTER (clock IS NULL OR clock < window_start + INTERVAL 3 MINUTE) AS least
        FROM (SELECT *, max(record_ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                             AND 1 PRECEDING) AS clock FROM accepted)
        GROUP BY ALL
        """,
        awkward_dir,
    )
    for window in bounds:
        count = counts_by_window.pop(
            (window["payment_method"], window["window_start"]), 0
        )
        assert window["least"] <= count <= window["most"]
    assert not counts_by_window


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (CardToGpayFallback, "stream_card_to_gpay_fallback"),
        (PendingTimeouts, "stream_pending_timeouts"),
        (UserSessions, "stream_user_sessions"),
        (VelocityAlerts, "stream_velocity_alerts"),
    ],
)
def test_output_is_independent_of_batch_count(
    spark, tmp_path, awkward_dir, job_type, name
):
    job = job_type(spark, str(tmp_path))
    archives = read_unified_archives(
        spark, awkward_dir, "transaction_id", "user_id", "amount", "status"
    )
    replay(job, archives, deliveries=5)
    assert_matches_sql(job.table.read(), build_job_sql(name), awkward_dir)


def test_interrupted_replay_resumes_from_checkpoint(spark, tmp_path, awkward_dir):
    class CrashingDeduplicator(ResendFilter):
        def write(self, df, batch):
            if batch.number == 1:
                raise OSError("power cut")
            super().write(df, batch)

    archives = read_unified_archives(
        spark, awkward_dir, "transaction_id", "user_id", "amount", "status"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay(CrashingDeduplicator(spark, str(tmp_path)), archives, deliveries=3)
    job = ResendFilter(spark, str(tmp_path))
    replay(job, archives, deliveries=3)
    assert_matches_sql(
        job.table.read(), build_job_sql("stream_dedup_payments"), awkward_dir
    )


def test_replay_restarts_after_failed_input_copy(spark, tmp_path, awkward_dir):
    job = SlidingTotals(spark, str(tmp_path))
    card_df, gpay_df = read_unified_archives(spark, awkward_dir, "amount", "status")
    with pytest.raises(Exception, match="power cut"):
        replay(
            job,
            [
                card_df,
                gpay_df.filter(F.assert_true(F.col("seq") < 0, "power cut").isNull()),
            ],
        )
    replay(job, [card_df, gpay_df])
    assert_matches_sql(
        job.table.read(), build_job_sql("stream_sliding_totals"), awkward_dir
    )


@pytest.mark.parametrize(
    "job_type",
    [CardToGpayFallback, LatestStates, PendingTimeouts, UserSessions, VelocityAlerts],
)
def test_reused_batch_is_evaluated_once(spark, deliver, job_type):
    evaluations = spark.sparkContext.accumulator(0)
    count_evaluation = F.udf(
        lambda: evaluations.add(1) is None, "boolean"
    ).asNondeterministic()

    class InstrumentedJob(job_type):
        def write(self, df, batch):
            super().write(df.filter(count_evaluation()), batch)

    deliver(job_type, payment("00:00", "PENDING"))
    deliver(
        InstrumentedJob,
        payment("00:20", "FAILED"),
        payment("09:00", payment_method="GPAY"),
    )
    assert evaluations.value == 2


@pytest.mark.parametrize("job_type", [SlidingTotals, UserTotals])
def test_overflowing_amount_is_rejected_without_failing_stream(deliver, job_type):
    deliver(
        job_type,
        payment("00:00", amount=1e40),
        payment("00:00", amount=1.0),
        crash=True,
    )
    job = deliver(
        job_type, payment("00:00", amount=2.0), payment("00:00", "FAILED", amount=1e40)
    )
    assert set(collect_sorted_tuples(job.table.read(), "total_amount")) == {(3,)}
    assert collect_sorted_tuples(job.rejects.read(), "amount", "reason") == [
        (1e40, "amount_too_large")
    ]


@pytest.mark.parametrize("job_type", [CardToGpayFallback, UserSessions, VelocityAlerts])
def test_late_row_does_not_scan_intervening_hours(deliver, job_type, monkeypatch):
    times = [at("00:30") + timedelta(hours=hours) for hours in range(0, 49, 4)]
    deliver(job_type, *(payment("00:00", "FAILED", record_ts=time) for time in times))
    times_read, original_read = set(), Table.read

    def spy_read(table: Table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        times_read.update(
            collect_sorted_tuples(
                df, "last_ts" if job_type is UserSessions else "record_ts"
            )
        )
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    deliver(
        job_type, *(payment("00:00", "FAILED", record_ts=times[i]) for i in (0, -1))
    )
    assert times_read == {(times[0],), (times[-1],)}
