"""Jobs that modify stored tables are idempotent and safe to interrupt."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe
from tests.compare import collect_sorted_tuples
from tillroll.operators.lateness import on_time_counts
from tillroll.plans.accounts.ledger import Ledger
from tillroll.plans.accounts.statements import write_statements
from tillroll.plans.quality.checks import validate
from tillroll.plans.transactions.imports import TransactionStates
from tillroll.plans.upkeep.counts import repair_counts, roll_up_old_minutes
from tillroll.plans.upkeep.erasure import erase_inactive_users
from tillroll.plans.upkeep.sinks import compact_sinks
from tillroll.sources.files import Folder
from tillroll.sources.outputs import FileSinks, counts_table
from tillroll.sources.tables import Table


def test_repair_and_rollup_are_idempotent_and_order_independent(spark, tmp_path):
    times = [at("00:10"), at("00:20"), at("05:00", day=2), at("00:30"), at("05:00")]
    payments_df = make_dataframe(spark, ({"record_ts": time} for time in times))
    counts = counts_table(spark, str(tmp_path))
    counts.replace(on_time_counts(payments_df))
    for _ in range(2):
        roll_up_old_minutes(counts)
        repair_counts(counts, payments_df)
        assert collect_sorted_tuples(
            counts.read(), "window_start", "window_end", "tx_count"
        ) == [
            (at("00:00"), at("01:00"), 3),
            (at("05:00"), at("05:01"), 1),
            (at("05:00", day=2), at("05:01", day=2), 1),
        ]


def test_ledger_loads_each_payment_exactly_once(spark, tmp_path, monkeypatch):
    initial_rows = [
        {"seq": 10, "amount": 0.1},
        {"seq": 11, "record_ts": at("00:00", day=2)},
    ]
    new_rows = [
        {"seq": 12, "amount": 0.2},
        {"seq": 1, "payment_method": "GPAY", "status": "FAILED"},
    ]
    Ledger(spark, str(tmp_path)).load(make_dataframe(spark, initial_rows))

    def fail_publish(*_):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", fail_publish)
        Ledger(spark, str(tmp_path)).load(
            make_dataframe(spark, initial_rows + new_rows)
        )

    ledger = Ledger(spark, str(tmp_path))
    for _ in range(2):
        ledger.load(make_dataframe(spark, initial_rows + new_rows))
    assert ledger.table.latest().progress == {"CARD": 12, "GPAY": 1}
    assert [row[2:] for row in collect_sorted_tuples(ledger.table.read())] == [
        (2, 0, Decimal("0.30"), 0),
        (1, 0, 1, 0),
        (0, 1, 0, 1),
    ]


def test_merging_imports_is_idempotent(spark, tmp_path):
    states = TransactionStates(spark, str(tmp_path))
    states.load(
        make_dataframe(
            spark, [{"transaction_id": "same"}, {"transaction_id": "old"}, {}]
        )
    )
    imports = [
        {"transaction_id": "same", "amount": 2.0},
        {"transaction_id": "old", "amount": 3.0, "record_ts": at("00:01")},
        {"transaction_id": "new", "amount": 4.0},
        {"transaction_id": "new", "payment_method": None},
    ]
    for _ in range(2):
        states.merge(make_dataframe(spark, imports))
        assert collect_sorted_tuples(
            states.table.read(), "transaction_id", "amount", "merge_action"
        ) == [
            ("new", 4.0, "inserted"),
            ("old", 3.0, "updated"),
            ("same", 1.0, "kept"),
        ]
        assert collect_sorted_tuples(states.without_key.read(), "origin") == [
            ("archive",),
            ("imports",),
        ]


def test_rerun_overwrites_statements(spark, tmp_path):
    write_statements(
        make_dataframe(spark, [{"user_id": "a"}, {"user_id": "b"}]), str(tmp_path)
    )
    table = write_statements(
        make_dataframe(spark, [{"user_id": "a", "amount": 2.0}]), str(tmp_path)
    )
    assert collect_sorted_tuples(table.read(), "user_id", "amount_to_date") == [
        ("a", 2)
    ]


def test_invalid_rows_are_stored_with_failed_checks(spark, tmp_path):
    identifiers = dict.fromkeys(
        ["transaction_id", "record_key", "user_id", "payment_reference"], "x"
    )
    valid_row = {**identifiers, "payment_ts": at("00:00")}
    validate(
        make_dataframe(spark, [valid_row, {**valid_row, "amount": 0.0, "user_id": ""}]),
        str(tmp_path),
    )
    violations = collect_sorted_tuples(
        Table.open(spark, str(tmp_path)).read(), "seq", "failed_checks"
    )
    assert violations == [(1, ["missing_user", "non_positive_amount"])]


def test_sink_compaction_keeps_duplicates_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    sinks = FileSinks(spark, str(tmp_path))
    batch_df = make_dataframe(
        spark, [{"transaction_id": "t"}, {"record_ts": at("00:00", day=2)}]
    )
    sinks.append(batch_df)
    sinks.append(batch_df)
    sinks.table.stage(sinks.records(batch_df))
    original_rows = collect_sorted_tuples(sinks.read())

    for _ in range(2):
        totals_df = compact_sinks(sinks).filter("sink_name = 'unified'")
        assert collect_sorted_tuples(totals_df, "payments", "transaction_ids") == [
            (2, 0),
            (2, 1),
        ]
    assert collect_sorted_tuples(sinks.read()) == original_rows
    assert len(sinks.table.read().inputFiles()) == 4


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_erasure_removes_pii_from_all_files_and_preserves_amounts(
    spark, tmp_path, file_format
):
    last_seen = {
        "gone": at("00:00"),
        "just active": at("00:00:01"),
        "new": at("00:00:01", day=8),
    }
    rows = [
        {"user_id": user, "payment_reference": user, "record_ts": ts}
        for user, ts in last_seen.items()
    ]
    sinks = FileSinks(spark, str(tmp_path), file_format)
    sinks.append(make_dataframe(spark, rows))
    assert erase_inactive_users(sinks) == []
    erasure_commit = sinks.table.latest()
    assert erase_inactive_users(sinks) == [] and sinks.table.latest() == erasure_commit

    assert collect_sorted_tuples(
        sinks.read("card"), "user_id", "payment_reference", "amount"
    ) == [
        (None, None, 1.0),
        ("just active", "just active", 1.0),
        ("new", "new", 1.0),
    ]
    files = [str(path) for path in tmp_path.rglob("part-*")]
    assert "gone" not in str(spark.read.format(file_format).load(files).collect())


def test_erasure_reports_previous_run_files_without_deleting_them(spark, tmp_path):
    rows = [{"user_id": "gone"}, {"record_ts": at("00:00", day=9)}]
    FileSinks(spark, str(tmp_path)).append(make_dataframe(spark, rows))
    previous_run_paths = sorted(str(path) for path in tmp_path.glob("write_id=*/*/*"))
    assert erase_inactive_users(FileSinks(spark, str(tmp_path))) == previous_run_paths


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_erasure_scans_two_sinks_for_users_and_rewrites_only_old_partitions(
    spark, tmp_path, monkeypatch, file_format
):
    last_seen = {
        "gone": at("23:59:59.999999"),
        "stays": at("00:00", day=2),
        "new": at("00:00", day=9),
    }
    sinks = FileSinks(spark, str(tmp_path), file_format)
    sinks.append(
        make_dataframe(
            spark,
            [{"user_id": user, "record_ts": ts} for user, ts in last_seen.items()],
        )
    )
    original_files = set(sinks.table.read().inputFiles())
    read_counts, original_read = [], Table.read

    def spy_read(table: Table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        read_counts.append(df.count())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    assert erase_inactive_users(sinks) == []
    assert read_counts == [3, 2]
    unchanged_files = original_files.intersection(sinks.table.read().inputFiles())
    assert unchanged_files == {
        path for path in original_files if "record_date=2024-01-01" not in path
    }


def test_erasure_preserves_recent_batches_from_previous_run(spark, tmp_path):
    previous_sinks = FileSinks(spark, str(tmp_path))
    previous_sinks.append(make_dataframe(spark, [{"user_id": "gone"}]))
    old_batch_paths = sorted(str(path) for path in tmp_path.glob("write_id=*/*/*"))
    previous_sinks.append(
        make_dataframe(spark, [{"user_id": "new", "record_ts": at("00:00", day=9)}])
    )
    original_files = list(tmp_path.rglob("part-*"))

    assert erase_inactive_users(FileSinks(spark, str(tmp_path))) == old_batch_paths
    assert collect_sorted_tuples(previous_sinks.read("unified"), "user_id") == [
        (None,),
        ("new",),
    ]
    assert all(path.exists() for path in original_files)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_handles_declines_duplicates_and_null_timestamps(
    spark, tmp_path, settings, broadcast_limit
):
    settings.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    erased_rows = [
        {"user_id": "", "seq": 0},
        {"user_id": "", "seq": 0},
        {"user_id": "", "record_ts": None},
        {"user_id": "only declined", "status": "FAILED"},
        {"user_id": "no sink of its own", "payment_method": None},
        {"user_id": "just inactive", "record_ts": at("11:59:59.999999", day=2)},
    ]
    unchanged_rows = [
        {"user_id": None},
        {"user_id": "never timed", "record_ts": None},
        {"user_id": "just active", "record_ts": at("12:00", day=2)},
        {"user_id": "declined lately", "payment_method": "GPAY"},
        {
            "user_id": "declined lately",
            "status": "FAILED",
            "record_ts": at("00:00", day=5),
        },
        {"user_id": None, "status": "FAILED", "record_ts": at("12:00", day=9)},
    ]
    details = {"payment_reference": "reference", "payment_detail": "detail"}
    payments_df = make_dataframe(
        spark, (row | details for row in erased_rows + unchanged_rows)
    )
    sinks = FileSinks(spark, str(tmp_path), "parquet")
    sinks.append(payments_df)
    assert erase_inactive_users(sinks) == []

    is_unchanged = F.col("seq") >= len(erased_rows)
    masked_columns = {
        name: F.when(is_unchanged, F.col(name)) for name in ("user_id", *details)
    }
    assert collect_sorted_tuples(sinks.read()) == collect_sorted_tuples(
        sinks.records(payments_df.withColumns(masked_columns))
    )
    assert len(list(tmp_path.rglob("part-*"))) == len(sinks.table.read().inputFiles())
