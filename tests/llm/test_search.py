"""Test top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.llm.texts import with_conflicting_columns
from tillroll.llm.ball_tree import NO_SCORE, BallTree, TreeSearch
from tillroll.llm.queries import nearest_embeddings
from tillroll.llm.search import quantise, top_inner_products
from tillroll.sql import build_job_sql

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            i: sum(x * y for x, y in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return rows


def make_clustered_vectors(count: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (12, 6))
    return centres[rng.integers(12, size=count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


@pytest.mark.parametrize("spread", [0, 150], ids=["mostly ties", "scattered"])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, spread):
    vectors = dict(enumerate(make_clustered_vectors(600, spread).tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 4, part_values=1600, leaf_size=3
    )
    assert collect_sorted_tuples(result) == brute_force_top_k(
        vectors, range(0, 600, 5), 4
    )


def test_bounds_prune_most_vectors_and_shared_kth_score_prunes_more():
    vectors = make_clustered_vectors(4000, 10)
    ids = np.arange(4000)
    tree = BallTree(ids, vectors, leaf_size=16)
    baseline = TreeSearch(tree, ids[:50], vectors[:50], 5, np.full(50, NO_SCORE))
    with_threshold = TreeSearch(tree, ids[:50], vectors[:50], 5, baseline.scores[:, -1])
    assert (with_threshold.ids == baseline.ids).all()
    assert with_threshold.scored < baseline.scored < 0.2 * 50 * len(vectors)


def test_top_k_handles_edge_case_rows(spark):
    int32_max = 2**31 - 1
    vectors = {
        0: [1, 2],
        1: [],
        2: [-3],
        3: [1, 2, 9],
        4: [int32_max, int32_max - 2],
        5: [int32_max, int32_max - 1],
    }
    ignored_rows = [
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
        (None, [1, 1]),
        (0, [1, 2]),
        (3, [0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *ignored_rows], SCHEMA), "score"
    )
    assert collect_sorted_tuples(top_inner_products(df, df, 9)) == brute_force_top_k(
        vectors, vectors, 9
    )
    assert top_inner_products(df.limit(0), df, 1).isEmpty()
    assert top_inner_products(df, df.limit(0), 1).isEmpty()


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    embedding = [0.999, -0.001, float("nan"), float("-inf"), None, 1e30]
    df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    assert df.select(quantise(F.col("embedding"))).first()[0] == [255, -1, *[None] * 4]


def test_nearest_embeddings_matches_sql_on_sample_data(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result, build_job_sql("nearest_embeddings"), sample_dir)
