"""Tests for components, shortest paths and risk propagation over shared devices and wallets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.compare import collect_rows, collect_sorted_tuples
from tillroll.operators.graphs import UserGraph, connected_components
from tillroll.plans.links.users import (
    decline_exposure_hops,
    decline_risk_spread,
    linked_user_groups,
)
from tillroll.sources import inputs


def test_long_chains_form_one_component_each(spark):
    edges_df = (
        spark.range(3999).filter("id <> 1999").selectExpr("id AS a", "id + 1 AS b")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("group")
        .agg(F.min("vertex"), F.count("*"))
    )
    assert collect_sorted_tuples(components_df.drop("group")) == [
        (0, 2000),
        (2000, 2000),
    ]


def test_users_are_linked_only_by_non_empty_identifiers_of_same_type(spark, tmp_path):
    rows = [
        {"user_id": "a", "device_id": "x", "upi_id": ""},
        {"user_id": "b", "device_id": "", "upi_id": "x"},
        {"user_id": "c", "device_id": "y", "upi_id": "x"},
        {"user_id": "", "device_id": "y", "upi_id": ""},
        {"user_id": None, "device_id": "x", "upi_id": "x"},
        {"user_id": "d", "device_id": "", "upi_id": None},
    ]
    groups_df = linked_user_groups(
        spark, write_tables(tmp_path, gpay_transactions=rows)
    )
    assert collect_sorted_tuples(groups_df) == [
        ("", "", 3),
        ("a", "a", 1),
        ("b", "", 3),
        ("c", "", 3),
        ("d", "d", 1),
    ]


def test_nearest_flagged_user_breaks_ties_by_smallest_id(spark, tmp_path):
    chain = enumerate("zbcda")
    rows = [
        {"user_id": user, "device_id": str(n + offset)}
        for n, user in chain
        for offset in (0, 1)
    ]
    rows += [{"user_id": user, "status": "FAILED"} for user in "za" * 3]
    hops_df = decline_exposure_hops(
        spark, write_tables(tmp_path, gpay_transactions=rows)
    )
    assert collect_sorted_tuples(hops_df) == [
        ("a", 0, "a"),
        ("b", 1, "z"),
        ("c", 2, "a"),
        ("d", 1, "a"),
        ("z", 0, "z"),
    ]


def test_shortest_paths_are_exact_on_long_chains(spark):
    sources = (0, 600, 607)
    id_col = F.col("id")
    user_col = F.format_string("u%04d", id_col).alias("user_id")
    device_col = F.explode(F.array(id_col, id_col + 1)).alias("identifier")
    chain_df = spark.range(608).select(user_col, device_col)
    hub_df = spark.range(1000, 3000).select(user_col, F.lit(604))
    flagged_df = spark.range(608).filter(id_col.isin(*sources)).select(user_col)
    result_df = UserGraph(chain_df.union(hub_df)).nearest(flagged_df)
    expected_nearest = (
        min((abs(n - source), f"u{source:04}") for source in sources)
        for n in range(608)
    )
    assert collect_sorted_tuples(result_df) == [
        *((f"u{n:04}", *nearest) for n, nearest in enumerate(expected_nearest)),
        *((f"u{n}", 4, "u0600") for n in range(1000, 3000)),
    ]


def test_visited_users_are_pruned_from_search_but_kept_in_result(spark, monkeypatch):
    edge_counts = []
    original_exchange = UserGraph._exchange

    def exchange_spy(graph, values, per_identifier, uses):
        edge_counts.append(uses.count())
        return original_exchange(graph, values, per_identifier, uses)

    monkeypatch.setattr(UserGraph, "_exchange", exchange_spy)
    edges = [
        (2 * device + member, device) for device in range(9) for member in range(3)
    ]
    graph = UserGraph(spark.createDataFrame(edges, "user_id long, identifier long"))
    result_df = graph.nearest(spark.range(1).toDF("user_id"))
    assert collect_sorted_tuples(result_df) == [
        (user, (user + 1) // 2, 0) for user in range(19)
    ]
    assert edge_counts[-1] < edge_counts[0] / 3


def test_shortest_paths_match_naive_relaxation_on_chains_cycles_and_cliques(spark):
    rng = random.Random(2)
    user_sets = [{n, n + 1} for n in range(300) if n % 100]
    user_sets += [{400 + n, 400 + (n + 1) % 9} for n in range(9)]
    user_sets += [
        set(rng.sample(range(300), size)) for size in (2, 2, 2, 2, 3, 5)
    ] + user_sets[:20]
    expected, previous = {source: (0, source) for source in (7, 150, 152, 999)}, None
    while expected != previous:
        previous = dict(expected)
        for users in (users for users in user_sets if users & expected.keys()):
            hops, source = min(expected[user] for user in users & expected.keys())
            candidate = (hops + 1, source)
            expected |= {
                user: min(expected.get(user, candidate), candidate) for user in users
            }

    edges = [
        (user, identifier)
        for identifier, users in enumerate(user_sets)
        for user in users
    ]
    graph = UserGraph(spark.createDataFrame(edges, "user_id long, identifier long"))
    result_df = graph.nearest(
        spark.createDataFrame([(7,), (150,), (152,), (999,)], "user_id long")
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (user, *nearest) for user, nearest in expected.items()
    )


@pytest.mark.parametrize(
    ("folder", "limit"), [("sample_dir", "10m"), ("awkward_dir", "-1")]
)
def test_risk_scores_match_linear_system_solution(
    spark, request, settings, folder, limit
):
    settings.set("spark.sql.autoBroadcastJoinThreshold", limit)
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(
        inputs.read_gpay_archive(spark, data_dir).dropna(subset="user_id")
    )
    user_indices = {
        user: index
        for index, user in enumerate(sorted({row["user_id"] for row in rows}))
    }

    payment_counts = Counter()
    decline_counts = Counter()
    users_by_identifier = defaultdict(set)
    for row in rows:
        payment_counts[row["user_id"]] += 1
        decline_counts[row["user_id"]] += row["status"] == "FAILED"
        for column in ("device_id", "upi_id"):
            if row[column]:
                users_by_identifier[column, row[column]].add(
                    user_indices[row["user_id"]]
                )
    incidence = np.zeros((len(user_indices), len(users_by_identifier)))
    for identifier, members in enumerate(users_by_identifier.values()):
        incidence[list(members), identifier] = 1

    base_risk = np.array(
        [
            (decline_counts[user] + 1) / (payment_counts[user] + 5)
            for user in user_indices
        ]
    )
    degrees = incidence.sum(axis=1, keepdims=True)
    transition = (incidence / np.maximum(degrees, 1)) @ (
        incidence / incidence.sum(axis=0)
    ).T + np.diag(degrees[:, 0] == 0)
    expected_risk = np.linalg.solve(
        np.eye(len(user_indices)) - transition / 2, base_risk / 2
    )
    assert collect_sorted_tuples(decline_risk_spread(spark, data_dir)) == [
        (user, base_risk[index], pytest.approx(expected_risk[index], abs=1e-10))
        for user, index in user_indices.items()
    ]
