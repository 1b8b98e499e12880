"""Tests for line-level cleaning, using handwritten pages and reference SQL."""

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tillroll.llm.quality_rules import QualityRules, clean_lines
from tillroll.llm.queries import quality_verdicts
from tillroll.sql import build_job_sql

BODY = make_prose(90, 0)
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page lines, each mapped to the rule that removes it (None if it is kept).
LINE_CASES = {
    "Home | News | Sport | Contact": "navigation",
    "« Next page »": "navigation",
    "© 2024 Somebody. ALL RIGHTS RESERVED.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    BODY.split("\n")[0]: "boilerplate",
    "A heading without an end": "punctuation",
    "Short. And then it goes on and on without any end at all": "punctuation",
    "buy### now$$$ cheap*** pills%%% today.": "punctuation",
    'She said, "Go home, now!"': None,
    "These are the parts:": None,
    "A finished sentence of some length, with a reference after it. [1]": None,
    "これは文です。": None,
    "   ": None,
}


@pytest.fixture(scope="module")
def judge(spark):
    def apply_rules(texts: list[str | None], **thresholds) -> list[dict]:
        cleaned_df = clean_lines(
            make_documents_df(spark, enumerate(texts)), QualityRules(**thresholds)
        )
        return collect_rows(cleaned_df.orderBy("doc_id"))

    return apply_rules


def test_each_rule_removes_matching_lines_and_keeps_document(judge):
    rows = judge([f"{BODY}\n{line}" for line in LINE_CASES])
    for (line, rule), row in zip(LINE_CASES.items(), rows, strict=True):
        assert [removed["rule"] for removed in row["removed_lines"]] == [rule] * bool(
            rule
        ), line
        assert row["clean_text"] == (BODY if rule else row["text"])
        assert row["kept"]


def test_deleting_removed_ranges_reproduces_clean_text(judge):
    texts = [
        f"Menü\n😀\n{BODY}\nx\n\nÉnd.\ny\nz",
        "a\nb",
        "a\n",
        "\na",
        *EDGE_CASE_TEXTS,
    ]
    for row in judge(texts):
        text = row["text"] or ""
        for removed in reversed(row["removed_lines"]):
            assert removed["end"] <= len(text)
            text = text[: removed["start"]] + text[removed["end"] :]
        assert text == row["clean_text"]


def test_rejects_document_when_more_than_half_is_removed(judge):
    body_chars = len("".join(BODY.split()))
    rows = judge(
        [f"{BODY}\n{'x' * n_removed}" for n_removed in (body_chars, body_chars + 1)]
    )
    assert [(row["kept"], row["base_failed"]) for row in rows] == [
        (True, False),
        (False, False),
    ]


def test_metrics_match_expected_values(judge):
    (row,) = judge(["a b c <é>\n \na b c <é>\n \nx x x x\vz"], min_words=1)
    assert [row[name] for name in METRIC_COLUMNS] == [13, 17, 4, 1, 12, True]


def test_rejects_short_and_repetitive_documents_with_valid_lines(judge):
    repeated = " ".join(f"w{i}." for i in range(25))
    texts = [
        make_prose(49, 1),
        make_prose(50, 1),
        *(f"{repeated} {make_prose(n, 2)} {repeated}" for n in (50, 49)),
    ]
    assert [row["kept"] for row in judge(texts)] == [False, True, True, False]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(make_prose(400_000, 3).split())
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (8, BODY),
        (8, BODY),
        (None, BODY),
    ]
    results = collect_rows(
        clean_lines(
            with_conflicting_columns(make_documents_df(spark, rows), "kept", "N_WORDS")
        )
    )
    assert_conflicting_columns_preserved(results)
    assert sorted(row["n_words"] for row in results if row["kept"]) == [
        90,
        90,
        90,
        400_000,
    ]
    for row in (row for row in results if row["doc_id"] in (0, 1, 2)):
        assert [row[name] for name in (*METRIC_COLUMNS, "kept")] == [
            0,
            0,
            0,
            0,
            0,
            True,
            False,
        ]


def test_quality_verdicts_match_sql_and_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    metrics_df = verdicts_df.select("doc_id", *METRIC_COLUMNS)
    assert_matches_sql(metrics_df, build_job_sql("quality_verdicts"), sample_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_rows(verdicts_df)}
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in stored(sample_dir, "labels")
    ]
    matches = [
        row["kept"] == label for row, label in labelled if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)
