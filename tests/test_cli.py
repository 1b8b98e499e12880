"""Test the CLI's backfill, streaming, lookup and maintenance commands."""

import json

import pytest

from tests.builders import StreamInputDir, at, record, write_tables
from tests.compare import collect_sorted_tuples
from tillroll.catalog import STREAM_JOBS
from tillroll.cli import EXIT_NOT_READY, main
from tillroll.schemas import RAW_FEED_SCHEMA
from tillroll.sources.inputs import archive_paths
from tillroll.sources.tables import Table


@pytest.fixture
def run(settings, capsys):
    """Run a command, assert its exit status, and return its stdout."""

    def run_command(*arguments, status: int = 0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data(tmp_path) -> str:
    archive_rows = [{"record_ts": at("00:05"), "amount": 1000.0}, {"amount": 500.0}]
    return write_tables(tmp_path / "data", card_transactions=archive_rows)


def test_backfill_streaming_and_maintenance_end_to_end(spark, tmp_path, run, data):
    folder_args = ("--folder", tmp_path / "out")
    error_response = json.loads(
        run("total-amount", "card", *folder_args, status=EXIT_NOT_READY)
    )
    assert "not ready" in error_response["error"]
    run("compact", tmp_path / "out" / "sinks", status=EXIT_NOT_READY)

    card_archive, gpay_archive = archive_paths(data)
    run("backfill", "--card", card_archive, "--gpay", gpay_archive, *folder_args)
    card, gpay = (
        StreamInputDir(spark, tmp_path / name, RAW_FEED_SCHEMA)
        for name in ("card", "gpay")
    )
    card.drop(record("00:05:30", amount=200))
    stream_args = ("--source-option", "maxFilesPerTrigger", "1", "--fold-after", "24")
    run(
        "stream",
        "--card",
        card.folder,
        "--gpay",
        gpay.folder,
        *folder_args,
        *stream_args
    )

    assert (
        run("total-amount", "card", *folder_args)
        == '{"method":"CARD","totalAmount":1700.0}\n'
    )
    with pytest.raises(SystemExit, match="must be stopped"):
        run("compact", tmp_path / "out" / "sinks")
    run("repair-counts", *folder_args, "--data-dir", data, "--stopped")
    for command in ("fold-counts", "redrive", "erase-inactive"):
        run(command, *folder_args, "--stopped")
    assert json.loads(
        run("tx-count", "Card", *folder_args, "--now", "2024-01-01T00:10")
    ) == {
        "method": "CARD",
        "windows": {"2024-01-01T00:00:00Z": 1, "2024-01-01T00:05:00Z": 2},
    }
    assert (
        len(run("compact", tmp_path / "out" / "sinks", "--stopped").splitlines()) == 4
    )

    assert json.loads(run("check", *folder_args))["problems"] == []
    totals = Table.open(spark, str(tmp_path / "out" / "totals")).as_sole_writer()
    totals.append(totals.read())
    with pytest.raises(SystemExit, match="disagree"):
        run("check", *folder_args)


def test_lists_and_runs_job_by_name(spark, tmp_path, run, data):
    assert "total_by_method" in run("jobs")
    run("run", "total_by_method", "--data-dir", data, "--output", tmp_path / "result")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        ("CARD", 1500.0)
    ]


def test_incremental_ledger_processes_only_new_records(spark, tmp_path, run, data):
    later_dir = write_tables(
        tmp_path / "later", card_transactions=[{"seq": 1}, {"seq": 2}]
    )
    for data_dir in (data, later_dir):
        run(
            "run",
            "daily_ledger_incremental",
            "--data-dir",
            data_dir,
            "--keep-in",
            tmp_path / "l",
        )
    ledger = Table.open(spark, str(tmp_path / "l")).read()
    assert collect_sorted_tuples(ledger, "accepted", "accepted_amount") == [(3, 1501)]

    with pytest.raises(SystemExit, match="keeps no tables"):
        run("run", "total_by_method", "--data-dir", data, "--keep-in", tmp_path)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_each_streaming_job_runs_on_raw_feeds(spark, tmp_path, run, settings, name):
    settings.set("spark.sql.shuffle.partitions", "1")
    card, gpay = (
        StreamInputDir(spark, tmp_path / feed, RAW_FEED_SCHEMA)
        for feed in ("card", "gpay")
    )
    pending = record(transactionId="t", status="PENDING")
    card.drop(
        pending, *[record("01:00", userId="u", status="FAILED")] * 5, {"payload": None}
    )
    gpay.drop(record("01:01", userId="u"))
    run(
        "follow",
        name,
        "--card",
        card.folder,
        "--gpay",
        gpay.folder,
        "--folder",
        tmp_path,
    )
    assert not Table.open(spark, str(tmp_path / "table")).read().isEmpty()
    rejects = Table.open(spark, str(tmp_path / "rejects")).read()
    assert collect_sorted_tuples(rejects, "payment_method", "seq", "reason") == [
        ("CARD", 6, "empty")
    ]
