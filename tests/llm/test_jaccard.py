"""Tests for the Jaccard join against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tillroll.llm.jaccard import JaccardJoin
from tillroll.llm.queries import near_duplicate_groups
from tillroll.llm.shingles import SimilarityConfig
from tillroll.sql import build_job_sql


def shingle_set(text: str | None, length: int) -> set[tuple]:
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, 1))
        if tokens
    }


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingle_set(text, similarity.words) for text in texts]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= Fraction(str(similarity.threshold)) * len(x | y)
    }


def brute_force_groups(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    group_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, similarity):
        min_id, max_id = sorted((group_ids[a], group_ids[b]))
        group_ids = [min_id if g == max_id else g for g in group_ids]
    return [
        (i, len(shingle_set(text, similarity.words)), group_ids[i])
        for i, text in enumerate(texts)
    ]


def make_near_duplicates(count: int, length: int, seed: int) -> list[str]:
    """Generate texts of varying similarity, each by editing a few words of an earlier text."""
    rng = random.Random(seed)
    variants = [words(length, seed)]
    for _ in range(count - 1):
        variant = list(rng.choice(variants))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randrange(3)] = rng.choices(
                "abc", k=rng.randrange(3)
            )
        variants.append(variant)
    return [" ".join(tokens) for tokens in variants]


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [(SimilarityConfig(5, 0.8), 256), (SimilarityConfig(1, 0.5, orders=4), 4)],
)
def test_links_and_groups_match_brute_force(spark, similarity, tile):
    texts = [
        text for n in (3, 12, 60, 150) for text in make_near_duplicates(50, n, seed=n)
    ]
    join = JaccardJoin(
        make_documents_df(spark, enumerate(texts)),
        similarity,
        shard_bytes=9000,
        tile=tile,
    )
    assert collect_sorted_tuples(join.groups()) == brute_force_groups(texts, similarity)
    canonical_ids = [texts.index(text) if text else i for i, text in enumerate(texts)]
    assert [
        text_id for _, _, text_id in collect_sorted_tuples(join.membership())
    ] == canonical_ids
    assert collect_sorted_tuples(join.links()) == [
        (a, b, jaccard)
        for (a, b), jaccard in brute_force_similar_pairs(texts, similarity).items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    short_doc = words(12, 1)
    medium_doc = words(21, 2)
    long_doc = words(200_000, 3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\tWORDS ", "É", "é"]
    texts += map(
        " ".join,
        [
            short_doc,
            short_doc[:-1],
            medium_doc,
            medium_doc[:-2],
            long_doc,
            ["x", *long_doc[9:]],
        ],
    )
    similarity = SimilarityConfig(words=3, threshold=0.9)
    documents = make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    join = JaccardJoin(
        with_conflicting_columns(documents, "size", "vertex", "component_id"),
        similarity,
    )
    expected = brute_force_groups(texts, similarity)
    assert [group_id for _, _, group_id in expected[16:]] == [16, 16, 18, 19, 20, 20]
    assert collect_sorted_tuples(join.groups()) == [
        (None, 1, 3),
        *sorted([*expected, (3, 1, 3)]),
    ]


def test_groups_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    base = words(300, 0)
    pair_counts = []
    original_verify = JaccardJoin._verified
    texts = [
        " ".join([*base[: i % 300], f"own{i}", *base[i % 300 + 1 :]])
        for i in range(1500)
    ]

    def count_and_verify(join: JaccardJoin, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    groups_df = JaccardJoin(
        make_documents_df(spark, enumerate(texts + texts[:1] * 1500))
    ).groups()
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert sum(pair_counts) < 2 * len(texts)


def test_near_duplicate_groups_match_sql(spark, sample_dir):
    groups_df = near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, build_job_sql("near_duplicate_groups"), sample_dir)
