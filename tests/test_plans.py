"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from tillroll import catalog
from tillroll.operators.codec import readable
from tillroll.operators.routing import accepted, route
from tillroll.operators.unify import decode_and_unify
from tillroll.sources import inputs
from tillroll.sources.marks import high_water_mark_for_method
from tillroll.sources.tables import Table


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that captures the physical plan of a DataFrame or a named job."""

    def explain(df_or_job: DataFrame | str) -> str:
        df = (
            catalog.jobs()[df_or_job](spark, sample_dir)
            if isinstance(df_or_job, str)
            else df_or_job
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan_text: str) -> list[str]:
    """Return the plan's operator names, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def get_shuffle_inputs(plan_text: str) -> list[str]:
    """Return the name of the child operator of each shuffle exchange."""
    operators = get_plan_operators(plan_text)
    return [
        operators[index - 1]
        for index, name in enumerate(operators)
        if name == "Exchange"
    ]


def test_totals_prune_columns_and_push_down_status_filter(plan):
    plan_text = plan("total_by_method")
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<amount:double,status:string>"
    }
    assert plan_text.count("PushedFilters: [Not(EqualNullSafe(status,FAILED))]") == 2


def test_single_method_route_scans_one_archive(plan):
    assert get_plan_operators(plan("accepted_card_payments")).count("Scan") == 1


@pytest.mark.parametrize(
    "job", ["on_time_count_per_minute", "grace_period_tradeoff", "method_silence_gaps"]
)
def test_only_partial_aggregates_are_shuffled(plan, job):
    assert get_shuffle_inputs(plan(job)) == ["HashAggregate"]


@pytest.mark.parametrize(
    ("job", "limits"), [("top_users_per_day", 1), ("stratified_audit_sample", 2)]
)
def test_rankings_apply_group_limit_before_shuffle(plan, job, limits):
    assert sorted(get_shuffle_inputs(plan(job))) == [
        "HashAggregate",
        *["WindowGroupLimit"] * limits,
    ]


def test_running_metrics_shuffle_payments_once(plan):
    assert (
        len(
            [
                name
                for name in get_shuffle_inputs(plan("running_state_updates"))
                if "Agg" not in name
            ]
        )
        == 1
    )


def test_latest_minute_counts_push_down_time_filter(plan):
    assert plan("latest_minute_counts").count("GreaterThanOrEqual(record_ts") == 2


def test_high_water_mark_filter_is_pushed_down_per_method(spark, sample_dir, plan):
    payments_df = inputs.archive(spark, sample_dir)
    plan_text = plan(
        payments_df.filter(
            payments_df.seq > high_water_mark_for_method({"CARD": 5, "GPAY": 7})
        )
    )
    assert re.findall(r"GreaterThan\(seq,(\d+)\)", plan_text) == ["5", "7"]


def test_routing_parses_each_payload_once_and_never_shuffles(spark, sample_dir, plan):
    decoded_df = decode_and_unify(
        *inputs.read_raw_feeds(spark, sample_dir, spread=False)
    )
    plan_text = plan(route(accepted(readable(decoded_df)), as_json=True))
    assert (
        plan_text.count("from_json(StructField(fence")
        == get_plan_operators(plan_text).count("Scan")
        == 2
    )
    assert not get_shuffle_inputs(plan_text) and "Python" not in plan_text


def test_latest_states_are_scanned_shuffled_and_sorted_once(plan):
    operators = get_plan_operators(plan("stream_payment_state_upsert"))
    assert [operators.count(name) for name in ("Scan", "Exchange", "Sort")] == [1, 1, 1]


def test_read_after_small_upsert_does_not_shuffle_base_data(spark, tmp_path, plan):
    table = Table(spark, str(tmp_path), key=["id"], unique_keys=True)
    for num_rows in (50_000, 1):
        table.upsert(spark.range(num_rows, numPartitions=1))
    operators = get_plan_operators(plan(table.read()))
    assert operators.count("BroadcastHashJoin") == operators.count("Exchange") == 1
