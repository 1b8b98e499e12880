"""Tests for raking: expected token counts match each marginal and samples follow probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tillroll.llm.mixing import Marginal, keyword_topic, mix_documents, word_count
from tillroll.llm.queries import TRAINING_MIX, TRAINING_SHARE, mixed_sample

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def sum_tokens_by(
    rows: list[dict], group_col: str, weight_col: str | None = "probability"
) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row[group_col]] += max(row["n_tokens"] or 0, 0) * (
            row[weight_col] if weight_col else 1
        )
    return sums


def test_probabilities_match_iterative_proportional_fitting(spark):
    rng = random.Random(0)
    cell_weights = {"a en": 9, "a fr": 1, "b en": 2, "b fr": 2, "c en": 1, "c fr": 3}
    cells = rng.choices(list(cell_weights), list(cell_weights.values()), k=6000)
    rows = [(i, *cell.split(), rng.randint(50, 150)) for i, cell in enumerate(cells)]
    marginals = [
        Marginal("source", {"a": 2, "b": 1, "c": 1}),
        Marginal("lang", exponent=0),
    ]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = collect_rows(mix_documents(documents, marginals, keep=0.25, tolerance=1e-4))

    available = np.zeros((3, 2))
    for _, source, lang, n_tokens in rows:
        available["abc".index(source), int(lang == "fr")] += n_tokens
    fitted = available.copy()
    budget = available.sum() / 4
    for _ in range(100):
        fitted *= (budget * np.array([0.5, 0.25, 0.25]) / fitted.sum(axis=1))[:, None]
        fitted *= budget / 2 / fitted.sum(axis=0)
    for row in mixed:
        rate = (fitted / available)[
            "abc".index(row["source"]), int(row["lang"] == "fr")
        ]
        assert row["probability"] == pytest.approx(rate, rel=2e-3)
    for column in ("source", "lang"):
        assert sum_tokens_by(mixed, column, "selected") == pytest.approx(
            sum_tokens_by(mixed, column), rel=0.12
        )


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [(0, "scarce", "en", 10), (1, "rich", "en", 590), (2, "unlisted", "en", 400)]
    marginals = [Marginal("source", {"scarce": 1, "rich": 1, "absent": 5})]
    mixed_df = mix_documents(spark.createDataFrame(rows, SCHEMA), marginals, keep=0.3)
    expected = {"scarce": 10, "rich": 290, "unlisted": 0}
    assert sum_tokens_by(collect_rows(mixed_df), "source") == pytest.approx(
        expected, rel=1e-3
    )


def test_last_marginal_takes_precedence_on_conflict(spark, caplog):
    documents = spark.createDataFrame(
        [(0, "a", "en", 100), (1, "b", "fr", 100)], SCHEMA
    )
    marginals = [
        Marginal("source", {"a": 3, "b": 1}),
        Marginal("lang", {"en": 1, "fr": 3}),
    ]
    mixed = collect_rows(mix_documents(documents, marginals, keep=0.2))
    assert sum_tokens_by(mixed, "lang") == pytest.approx({"en": 10, "fr": 30})
    assert "cannot all be met" in caplog.text


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, None, 30),
        (1, "", "en", 10),
        (None, "a", "en", 5),
        (3, "a", "en", None),
    ]
    rows += [(4, "a", "en", -7), (5, "void", "en", 0), *[(6, "a", "en", 10)] * 2]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "selected", "weight", "rate"
    )
    mixed = collect_rows(
        mix_documents(documents, [Marginal("source", exponent=0)], keep=40 / 65)
    )
    assert_conflicting_columns_preserved(mixed)
    assert len(mixed) == len(rows)
    rates = {row["source"]: row["probability"] for row in mixed}
    assert rates == pytest.approx({None: 0.5, "": 0.5, "a": 0.8, "void": 0})
    assert len({row["selected"] for row in mixed if row["doc_id"] == 6}) == 1


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "gardening",
        "Gardening beats astronomy, says GARDENING",
        "astronomy",
        *EDGE_CASE_TEXTS[:5],
    ]
    documents = make_documents_df(
        spark, enumerate([*texts, make_prose(50_000, 0) + " astronomy" * 9])
    )
    enriched_df = documents.select(
        "doc_id", keyword_topic(1 << 30).alias("topic"), word_count()
    )
    _, topics, word_counts = zip(*collect_sorted_tuples(enriched_df))
    assert topics[0] == topics[1] != topics[2] == topics[8]
    assert topics[3:8] == (None,) * 5
    assert word_counts == (1, 5, 1, 0, 0, 0, 1, 2, 50_009)


def test_mixed_sample_matches_all_three_marginals(spark, sample_dir):
    rows = collect_rows(mixed_sample(spark, sample_dir))
    budget = TRAINING_SHARE * sum(row["n_tokens"] for row in rows)
    for marginal in TRAINING_MIX:
        available, allocated = (
            sum_tokens_by(rows, marginal.column, weight_col)
            for weight_col in (None, "probability")
        )
        largest = max(available, key=available.get)
        scale = allocated[largest] / available[largest] ** marginal.exponent
        targets = {
            level: min(n, scale * n**marginal.exponent)
            for level, n in available.items()
        }
        assert allocated == pytest.approx(targets, abs=0.003 * budget)
        assert allocated.total() == pytest.approx(budget, rel=0.005)
