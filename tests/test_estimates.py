"""Approximate aggregates and samples stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.builders import make_edge_case_tables, write_tables
from tests.compare import collect_rows, sql_rows, collect_sorted_tuples
from tillroll.functions.sketches import distinct_estimate, distinct_sketch
from tillroll.plans.accounts.audit import stratified_audit_sample
from tillroll.plans.estimates import activity
from tillroll.plans.estimates.known_ids import IdBloomFilter, approx_known_id_screen
from tillroll.sources import inputs
from tillroll.sources.files import Folder
from tillroll.streaming.windows.aggregates import stream_approx_distinct_users


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_approx_active_users_within_tolerance(spark, data):
    query = (
        "SELECT DISTINCT record_date, user_id FROM accepted WHERE user_id IS NOT NULL"
    )
    daily_users = [tuple(row.values()) for row in sql_rows(query, data)]

    def expected_user_count(end_date, days: int):
        return approx_count(
            len(
                {user for day, user in daily_users if 0 <= (end_date - day).days < days}
            )
        )

    expected = [
        (day, expected_user_count(day, 1), expected_user_count(day, 7))
        for day in sorted({day for day, _ in daily_users})
    ]
    assert (
        collect_sorted_tuples(activity.approx_rolling_active_users(spark, data))
        == expected
    )


def test_approx_hourly_distinct_users_within_tolerance(spark, data):
    exact_rows = sql_rows(
        """
        SELECT payment_method, date_trunc('hour', record_ts), count(*), count(DISTINCT user_id)
        FROM accepted WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
        data,
    )
    expected = [
        (*key, approx_count(user_count))
        for *key, user_count in map(dict.values, exact_rows)
    ]
    assert collect_sorted_tuples(stream_approx_distinct_users(spark, data)) == expected


def test_distinct_estimate_ignores_partitioning_and_duplicates(spark):
    def estimate_distinct(num_copies: int, num_partitions: int) -> int:
        users_df = spark.range(0, 3000 * num_copies, 1, num_partitions).selectExpr(
            "id % 3000 AS user_id"
        )
        return users_df.agg(distinct_estimate(distinct_sketch("user_id"))).first()[0]

    assert (
        estimate_distinct(1, 1)
        == estimate_distinct(1, 7)
        == estimate_distinct(3, 4)
        == approx_count(3000)
    )


def test_empty_user_id_counts_as_distinct_user(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, card_transactions=[{"user_id": ""}, {"user_id": None}]
    )
    assert collect_sorted_tuples(
        activity.approx_rolling_active_users(spark, data_dir), "approx_users_1d"
    ) == [(1,)]


def test_approx_amount_quantiles_within_rank_tolerance(spark, data):
    query = """
        SELECT payment_method, record_date, list(amount ORDER BY amount) AS amounts
        FROM accepted GROUP BY ALL ORDER BY 1, 2
    """
    approx_rows = collect_sorted_tuples(
        activity.approx_daily_amount_quantiles(spark, data)
    )
    for exact_row, approx_row in zip(sql_rows(query, data), approx_rows, strict=True):
        _, _, count, min_amount, *quantiles, max_amount = approx_row
        amounts = exact_row["amounts"]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.fixture(scope="module")
def many_users_dir(tmp_path_factory) -> str:
    """Write far more users than the sketch tracks, some with 0.2% to 0.7% of the payments each."""
    users = [f"rare {n}" for n in range(60_000)]
    users += [f"heavy {count}" for count in range(120, 460, 20) for _ in range(count)]
    random.Random(0).shuffle(users)
    rows = ({"user_id": user} for user in users)
    return write_tables(tmp_path_factory.mktemp("users"), card_transactions=rows)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "many_users_dir"])
def test_approx_heavy_hitters_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT payment_method, user_id, count(*),
               CAST(sum(count(*)) OVER (PARTITION BY payment_method) AS BIGINT)
        FROM payments WHERE user_id IS NOT NULL GROUP BY 1, 2
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(activity.approx_heavy_users(spark, data_dir))
    }
    for method, user, count, total in map(dict.values, sql_rows(query, data_dir)):
        if (method, user) in heavy_hitters:
            assert count >= 0.003 * total
            expected_count = pytest.approx(count, abs=math.ceil(0.001 * total))
            assert heavy_hitters.pop((method, user)) == (expected_count, total)
        else:
            assert count <= 0.005 * total
    assert not heavy_hitters


def test_known_id_screen_has_no_false_negatives(spark, data):
    query = """
        SELECT transaction_id, count(*),
               coalesce(transaction_id IN (SELECT transaction_id FROM payments), false)
        FROM unified_imports WHERE transaction_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    exact_rows = [tuple(row.values()) for row in sql_rows(query, data)]
    approx_rows = collect_sorted_tuples(approx_known_id_screen(spark, data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    confusion_matrix = Counter(
        (exact[2], approx[2])
        for exact, approx in zip(exact_rows, approx_rows, strict=True)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5


def test_bloom_filter_uses_under_three_bytes_per_payment(spark, tmp_path, large_dir):
    archive_df = inputs.archive(spark, large_dir)
    IdBloomFilter(spark, str(tmp_path)).build(archive_df)
    assert Folder(spark, str(tmp_path)).size() < 3 * archive_df.count()


def test_audit_sample_is_representative_of_each_stratum(spark, data):
    query = "SELECT *, if(is_declined, 'declined', 'accepted') AS outcome FROM payments"
    strata = defaultdict(lambda: ([], []))
    sampled_rows = collect_rows(stratified_audit_sample(spark, data))
    for index, rows in enumerate([sql_rows(query, data), sampled_rows]):
        for row in rows:
            strata[row["payment_method"], row["record_date"], row["outcome"]][
                index
            ].append(row)

    for population, sample in strata.values():
        assert (
            len(sample)
            == len({row["seq"] for row in sample})
            == min(100, len(population))
        )
        assert {row["sample_weight"] for row in sample} == {
            len(population) / len(sample)
        }
        for column in ("seq", "amount"):
            population_values, sample_values = (
                sorted(row[column] for row in rows) for rows in (population, sample)
            )
            assert set(sample_values) <= set(population_values)
            for value in population_values:
                population_cdf = bisect_right(population_values, value) / len(
                    population_values
                )
                assert (
                    abs(
                        bisect_right(sample_values, value) / len(sample_values)
                        - population_cdf
                    )
                    <= 0.3
                )


def test_audit_sample_ignores_row_order(spark, tmp_path, awkward_dir):
    reversed_tables = {
        name: rows[::-1] for name, rows in make_edge_case_tables(seed=1).items()
    }
    reversed_sample_df = stratified_audit_sample(
        spark, write_tables(tmp_path, **reversed_tables)
    )
    assert collect_sorted_tuples(reversed_sample_df) == collect_sorted_tuples(
        stratified_audit_sample(spark, awkward_dir)
    )
