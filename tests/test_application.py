"""End-to-end tests for the payment application. All payments and malformed payloads are synthetic."""

import json
import os
from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import StreamInputDir, at, make_dataframe, record, write_tables
from tests.compare import collect_sorted_tuples
from tillroll.functions.times import DAY, HOUR, MINUTE
from tillroll.plans.feeds.ingest import IngestedFeed, ingest_strictly
from tillroll.plans.routing.backfill import backfill, summarise_outputs_by_day
from tillroll.plans.upkeep.consistency import check_outputs
from tillroll.plans.upkeep.counts import repair_counts
from tillroll.plans.upkeep.redrive import redrive
from tillroll.schemas import RAW_FEED_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.outputs import FileSinks, Outputs
from tillroll.sources.tables import MicroBatch, SecondWriter, Table
from tillroll.streaming.application.counts import (
    ExpiringCountStrategy,
    RetainingCountStrategy,
)
from tillroll.streaming.application.handover import seed_from_archive
from tillroll.streaming.application.payments import PaymentApplication


@pytest.fixture
def card(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path / "card", RAW_FEED_SCHEMA)


@pytest.fixture
def gpay(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(spark, tmp_path / "gpay", RAW_FEED_SCHEMA)


@pytest.fixture
def run(spark, tmp_path, card, gpay):
    """Start a new application in the same directory, process available input, and return its outputs."""

    def run_application(**options) -> Outputs:
        job = PaymentApplication(spark, str(tmp_path), **options)
        job.catch_up(card.stream, gpay.stream)
        return job.outputs

    return run_application


def test_payments_are_routed_to_sinks_and_aggregated(run, card, gpay):
    sensitive_fields = {
        "cardNumber": "XXXX-1234",
        "cardHolderName": "Holder",
        "expiryDate": "12/28",
    }
    card.drop(
        {
            **record(transactionId="c1", amount=1500, **sensitive_fields),
            "record_key": "own key",
        },
        record(transactionId="c2", amount=200, status="SUCCESS"),
        record(transactionId="c3", amount=99, status="FAILED"),
        {"payload": "{"},
    )
    gpay.drop(
        *[record(transactionId="g1", amount=40.25, status="SUCCESS")] * 2,
        record(transactionId="g2", amount=15, status="failed"),
        record(transactionId="g3", amount=-0.5, status="PENDING"),
        record(transactionId="g4", amount=7, status="FAILED"),
    )
    outputs = run()

    def get_ids(sink: str) -> str:
        return " ".join(
            transaction_id
            for (transaction_id,) in collect_sorted_tuples(
                outputs.sinks.read(sink), "transaction_id"
            )
        )

    assert get_ids("dead_letter") == "c3 g4"
    assert get_ids("unified") == "c1 c2 g1 g1 g2 g3"
    assert (get_ids("card"), get_ids("gpay")) == ("c1 c2", "g1 g1 g2 g3")
    assert collect_sorted_tuples(outputs.totals.read()) == [
        ("CARD", 1700.0),
        ("GPAY", 95.0),
    ]
    assert collect_sorted_tuples(outputs.rejects.read(), "payload", "reason") == [
        ("{", "not_object")
    ]

    sink_row = (
        outputs.sinks.table.read()
        .filter("sink_name = 'card' AND record_key = 'own key'")
        .first()
    )
    assert json.loads(sink_row.payload) == {
        "transactionId": "c1",
        "userId": None,
        "amount": 1500.0,
        "status": None,
        "paymentMethod": "CARD",
        "paymentReference": "XXXX-1234",
        "paymentDetail": None,
        "timestamp": None,
    }


def test_minute_windows_stay_open_or_closed_across_restarts(run, card):
    def process_and_get_counts(*records: dict) -> list[int]:
        card.drop(*records)
        return [row[-1] for row in collect_sorted_tuples(run().counts.read())]

    assert process_and_get_counts(
        record("00:00:10", amount=1), record("00:05", status="FAILED")
    ) == [1]
    assert process_and_get_counts(
        record("00:00:30"), record("00:01"), record("00:00:45", amount=2)
    ) == [2, 1]
    assert process_and_get_counts(record("00:00:50", amount=4), record("00:01:20")) == [
        2,
        2,
    ]
    outputs = run()
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 7.0)]
    assert outputs.sinks.read("unified").count() == 6


def test_tables_are_readable_while_the_job_runs(spark, tmp_path, card, gpay):
    reader = Outputs.under(spark, str(tmp_path))
    with PaymentApplication(spark, str(tmp_path)).running(
        card.stream, gpay.stream
    ) as query:
        for expected_count in (1, 2):
            card.drop(record(amount=10))
            query.processAllAvailable()
            assert collect_sorted_tuples(reader.totals.read(), "total_amount") == [
                (10.0 * expected_count,)
            ]
            assert collect_sorted_tuples(reader.counts.read(), "tx_count") == [
                (expected_count,)
            ]
            assert query.isActive


@pytest.mark.parametrize("broken", ["sinks", "totals"])
def test_writes_exactly_once_after_crash_between_outputs(
    spark, tmp_path, run, card, broken
):
    card.drop(record(amount=1500))
    failing_output = MagicMock(
        **{f"{method}.side_effect": OSError for method in ("append", "read_if_ready")}
    )
    with pytest.raises(StreamingQueryException, match="OSError"):
        run(
            outputs=replace(
                Outputs.under(spark, str(tmp_path)), **{broken: failing_output}
            )
        )

    card.drop(record(amount=200))
    outputs = run()
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 1700.0)]
    assert collect_sorted_tuples(outputs.counts.read(), "tx_count") == [(2,)]
    assert collect_sorted_tuples(outputs.sinks.read("unified"), "amount") == [
        (200.0,),
        (1500.0,),
    ]


def test_strict_mode_fails_before_any_write(spark, tmp_path, run, gpay):
    gpay.drop(record(amount=1), record(amount="?"))
    with pytest.raises(
        StreamingQueryException, match='"GPAY".*"topic_offset":1.*bad_amount'
    ):
        run(strict=True)
    assert not Outputs.under(spark, str(tmp_path)).totals.is_ready()


def test_seed_from_archive_is_idempotent_and_preserves_stream_time(
    spark, tmp_path, run, card
):
    outputs = Outputs.under(spark, str(tmp_path), "totals", "counts")
    archive = make_dataframe(
        spark, [{"seq": 999, "record_ts": at("00:05"), "amount": 100.0}]
    )
    for time in ("00:04:59", "00:05:30"):
        seed_from_archive(outputs, archive)
        card.drop(record(time, amount=1))
        run(outputs=outputs)
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 102.0)]
    assert collect_sorted_tuples(outputs.counts.read(), "window_start", "tx_count") == [
        (at("00:05"), 2)
    ]


def test_backfill_overwrites_existing_output_and_matches_across_formats(
    spark, tmp_path, awkward_dir
):
    small_dir = write_tables(tmp_path / "small", card_transactions=[{}])
    summary_columns = ("output_name", "payment_method", "record_date", "payments")
    fresh = Outputs.under(spark, str(tmp_path / "fresh"), sink_format="parquet")
    reused = Outputs.under(spark, str(tmp_path / "reused"), sink_format="json")
    for data_dir, outputs in (
        (awkward_dir, fresh),
        (small_dir, reused),
        (awkward_dir, reused),
    ):
        backfill(spark, *inputs.archive_paths(data_dir), outputs)
    assert collect_sorted_tuples(
        summarise_outputs_by_day(reused), *summary_columns
    ) == collect_sorted_tuples(summarise_outputs_by_day(fresh), *summary_columns)


def test_backfill_validates_both_schemas_before_writing(spark, tmp_path, awkward_dir):
    card_path, _ = inputs.archive_paths(awkward_dir)
    with pytest.raises(
        inputs.SchemaMismatchError, match="upi_id should be string but is missing"
    ):
        backfill(spark, card_path, card_path, Outputs.under(spark, str(tmp_path)))
    assert not any(tmp_path.iterdir())


def test_small_single_file_feed_is_repartitioned_for_parsing(spark, large_dir):
    original_df, repartitioned_df = (
        inputs.read_raw_feed(spark, large_dir, "CARD", repartition)
        for repartition in (False, True)
    )
    assert repartitioned_df.rdd.getNumPartitions() == min(
        4, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_tuples(repartitioned_df, "seq") == collect_sorted_tuples(
        original_df, "seq"
    )


def test_ingest_preserves_raw_payload_of_rejected_records(spark, tmp_path):
    ingested = IngestedFeed(spark, str(tmp_path), "GPAY")
    ingested.load(
        make_dataframe(
            spark, [record(deviceId="d"), record(amount=None)], RAW_FEED_SCHEMA
        )
    )
    assert collect_sorted_tuples(ingested.payments(), "seq", "device_id") == [(0, "d")]
    assert collect_sorted_tuples(ingested.rejects(), "seq", "payload") == [
        (1, '{"amount": null}')
    ]


def test_ingesting_a_repaired_feed_clears_its_rejects(spark, tmp_path):
    ingested = IngestedFeed(spark, str(tmp_path), "CARD")
    for amount in (None, 2.5):
        ingested.load(make_dataframe(spark, [record(amount=amount)], RAW_FEED_SCHEMA))
    assert collect_sorted_tuples(ingested.payments(), "amount") == [(2.5,)]
    assert ingested.rejects().isEmpty()


def test_strict_ingest_halts_partition_at_first_bad_record_and_logs_error(
    spark, tmp_path, caplog
):
    rows = [record(), {"payload": None}, record(), {**record(), "topic_partition": 1}]
    progress = ingest_strictly(
        {"CARD": make_dataframe(spark, rows, RAW_FEED_SCHEMA)}, str(tmp_path)
    )
    assert collect_sorted_tuples(progress) == [
        ("CARD", 0, 1, 1, 2),
        ("CARD", 1, None, 1, 0),
    ]
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/card").read(), "seq") == [
        (0,),
        (3,),
    ]
    assert [(entry.levelname, entry.message) for entry in caplog.records] == [
        ("ERROR", "CARD feed, partition 0 halted at offset 1; 2 records held back")
    ]


def test_observed_metrics_count_received_bad_and_declined_records(
    spark, tmp_path, card, gpay
):
    card.drop(record(), record(status="FAILED"), record(status="FAILED", amount=None))
    query = PaymentApplication(spark, str(tmp_path)).start(
        card.stream, gpay.drop(record())
    )
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["records"]
    assert metrics.asDict() == {"received": 4, "bad": 1, "declined": 1}


def test_check_outputs_reports_each_inconsistency(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", card_transactions=[{}, {}], gpay_transactions=[{}]
    )
    outputs = Outputs.under(spark, str(tmp_path), sink_format="parquet")
    backfill(spark, *inputs.archive_paths(data_dir), outputs)

    def collect_problems() -> list[tuple]:
        return collect_sorted_tuples(
            check_outputs(outputs), "payment_method", "problems"
        )

    assert collect_problems() == [("CARD", []), ("GPAY", [])]
    incomplete_df = outputs.sinks.read().filter("sink_name != 'unified' OR seq = 0")
    status = F.when(F.col("sink_name") == "gpay", "FAILED")
    outputs.sinks.table.replace(incomplete_df.withColumn("status", status))
    assert collect_problems() == [
        ("CARD", ["method_sink_differs", "total_differs", "counted_too_many"]),
        ("GPAY", ["misrouted"]),
    ]


def test_stream_reads_file_with_old_modification_time(spark, run, card):
    card.stream = inputs.read_parquet_stream(spark, str(card.folder), RAW_FEED_SCHEMA)
    card.drop(record(amount=100))
    run()
    card.drop(record(amount=50))
    backdated_file = card.folder / "1-2.parquet"
    os.utime(
        backdated_file, (0, backdated_file.stat().st_mtime - (30 * DAY).total_seconds())
    )
    assert collect_sorted_tuples(run().totals.read()) == [("CARD", 150.0)]


def test_out_of_order_batch_fails_before_any_write(run, card, gpay):
    card.drop({**record(), "seq": 10}, {**record(), "seq": 30})
    run()
    gpay.drop({**record(), "seq": 5})
    commits = [table.latest() for table in run().tables()]
    card.drop({**record(), "seq": 20}, {**record(), "seq": 40})
    outputs = Outputs.under(card.stream.sparkSession, str(card.folder.parent))
    with pytest.raises(
        StreamingQueryException, match="OutOfOrder.*seq 20 of the CARD feed"
    ):
        run()
    assert [table.latest() for table in outputs.tables()] == commits


def test_backfill_over_stream_output_requires_reset_and_loses_no_data(
    spark, tmp_path, run, card
):
    archives = inputs.archive_paths(
        write_tables(tmp_path / "data", card_transactions=[{}])
    )
    card.drop(record(amount=100), {"payload": "{"})
    outputs = run()
    stale_job = PaymentApplication(spark, str(tmp_path))
    with pytest.raises(SecondWriter):
        backfill(spark, *archives, outputs)
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 100.0)]

    backfill(spark, *archives, outputs, reset=True)
    with pytest.raises(SecondWriter, match="reset"):
        stale_job.write(None, MicroBatch("still running", 1))
    card.drop(record(amount=10))
    outputs = run()
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 111.0)]
    assert (outputs.sinks.read("unified").count(), outputs.rejects.read().count()) == (
        3,
        1,
    )


def test_compaction_limits_directories_per_day_and_preserves_rows(spark, tmp_path):
    sinks = FileSinks(spark, str(tmp_path), "parquet", max_writes=5)
    payments = make_dataframe(
        spark, [{"record_ts": at("00:00", day=1 + n % 2)} for n in range(100)]
    )
    for batch_id in range(50):
        batch_df = payments.filter(
            F.col("seq").between(2 * batch_id, 2 * batch_id + 1)
        ).coalesce(1)
        sinks.append(batch_df, MicroBatch("stream", batch_id))
        dirs_per_day = Counter(
            directory.partition("/")[2] for directory in sinks.table.latest().folders
        )
        assert max(dirs_per_day.values()) < 10
    assert collect_sorted_tuples(sinks.read("card"), "seq") == [
        (n,) for n in range(100)
    ]


def test_batches_read_counts_table_only_after_repair(spark, run, card, monkeypatch):
    read_paths, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args, **kwargs: read_paths.append(table.path)
        or original_read(table, *args, **kwargs),
    )
    for _ in range(2):
        card.drop(record())
        counts = run().counts
    assert counts.path not in read_paths

    repair_counts(counts.as_sole_writer(), make_dataframe(spark, [{}] * 5))
    card.drop(record())
    assert collect_sorted_tuples(run().counts.read(), "tx_count") == [(6,)]


def test_streaming_job_rolls_up_old_counts_to_hourly_windows(run, card):
    for times in (["00:10", "00:20"], ["05:00"], ["05:00:30", "00:30"]):
        card.drop(*map(record, times))
        outputs = run(counting=RetainingCountStrategy(fold_after=HOUR))
    assert collect_sorted_tuples(outputs.counts.read().drop("payment_method")) == [
        (at("00:00"), at("01:00"), 2),
        (at("05:00"), at("05:01"), 2),
    ]


def test_shared_stream_time_closes_windows_across_payment_methods(run, card, gpay):
    card.drop({**record("00:01"), "seq": 1})
    for seqs in ((0, 2), (3,)):
        gpay.drop(*({**record("00:00"), "seq": seq} for seq in seqs))
        outputs = run(counting=RetainingCountStrategy(shared_clock=True))
    assert collect_sorted_tuples(
        outputs.counts.read(), "payment_method", "tx_count"
    ) == [("CARD", 1), ("GPAY", 1)]


def test_windows_expire_exactly_once_after_crash(
    spark, tmp_path, run, card, monkeypatch
):
    outputs = Outputs.under(spark, str(tmp_path), "counts")
    history = Table(spark, f"{tmp_path}/history")

    def process_and_read_tables(*times: str) -> list[list[tuple]]:
        card.drop(*map(record, times))
        run(outputs=outputs, counting=ExpiringCountStrategy(history, 10 * MINUTE))
        return [
            collect_sorted_tuples(table.read(), "window_start", "tx_count")
            for table in (history, outputs.counts)
        ]

    assert process_and_read_tables("00:00", "00:10") == [
        [],
        [(at("00:00"), 1), (at("00:10"), 1)],
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", MagicMock(side_effect=OSError))
        process_and_read_tables("00:10:01")
    assert process_and_read_tables("00:00:30") == [
        [(at("00:00"), 1)],
        [(at("00:10"), 2)],
    ]


def test_redrive_is_idempotent_after_interruption(
    spark, tmp_path, run, card, monkeypatch
):
    card.drop(record("00:01", amount=1), record("00:00", amount=10, timestamp="?"))
    card.drop({"payload": "{"})
    run()
    outputs = Outputs.under(spark, str(tmp_path), sole_writer=True)
    recovered = Table(spark, f"{tmp_path}/recovered")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", MagicMock(side_effect=OSError))
        redrive(outputs, recovered)

    card.drop(record("00:01", amount=100, timestamp="?"))
    run()
    for _ in range(2):
        redrive(outputs, recovered)
    card.drop(record("00:01", amount=1000))
    outputs = run()
    assert collect_sorted_tuples(outputs.totals.read()) == [("CARD", 1111.0)]
    assert collect_sorted_tuples(outputs.counts.read(), "window_start", "tx_count") == [
        (at("00:01"), 3)
    ]
    assert collect_sorted_tuples(outputs.sinks.read("card"), "seq") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(recovered.read(), "seq") == [(1,), (3,)]
    assert collect_sorted_tuples(outputs.rejects.read(), "payload", "reason") == [
        ("{", "not_object")
    ]
