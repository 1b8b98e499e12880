"""Test suffix-sort deduplication against brute force, and the loser tree against ``sorted``."""

import hashlib
import random
import re
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tillroll.llm import loser_tree
from tillroll.llm.queries import repeated_passages
from tillroll.llm.repeats import remove_repeats


def with_lcp_lengths(strings: list[bytes]) -> list[tuple[int, bytes]]:
    return [
        (len(commonprefix(pair)), pair[1]) for pair in zip([b"", *strings], strings)
    ]


def brute_force_remove_repeats(texts: dict[int, str | None], window: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        spans = re.finditer(b"x+", repeat_mask)
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "removed": [
                    {"start": span.start(), "end": span.end()} for span in spans
                ],
                "kept_bytes": bytes(
                    byte for byte, masked in zip(text, repeat_mask) if not masked
                ),
            }
        )
    return rows


@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=5, max_size=5).map(str.encode)), max_size=11
    )
)
@settings(deadline=None)
def test_loser_tree_merges_runs_with_lcp_lengths(runs):
    merged = list(
        loser_tree.merge([iter(with_lcp_lengths(sorted(run))) for run in runs])
    )
    assert [entry[1:] for entry in merged] == with_lcp_lengths(sorted(sum(runs, [])))
    for index, run in enumerate(runs):
        assert [string for source, _, string in merged if source == index] == sorted(
            run
        )


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    matched_lengths = []
    original_compare = loser_tree._compare
    runs = [sorted(b"p" * 90 + rng.randbytes(4) for _ in range(50)) for _ in range(16)]

    def compare_spy(first: bytes, second: bytes, known_lcp: int) -> tuple[bool, int]:
        is_smaller, lcp = original_compare(first, second, known_lcp)
        matched_lengths.append(lcp - known_lcp)
        return is_smaller, lcp

    monkeypatch.setattr(loser_tree, "_compare", compare_spy)
    merged = list(loser_tree.merge([iter(with_lcp_lengths(run)) for run in runs]))
    input_lcp_total = sum(lcp for run in runs for lcp, _ in with_lcp_lengths(run))
    assert sum(matched_lengths) == sum(lcp for _, lcp, _ in merged) - input_lcp_total


@pytest.mark.parametrize(
    "options",
    [
        {"window": 100},
        {"window": 100, "run_bytes": 1500, "fan_out": 4},
        {"window": 23, "run_bytes": 400, "fan_out": 64},
    ],
    ids=["one run", "several exchanges and hot heads", "short windows"],
)
def test_remove_repeats_matches_brute_force(spark, options):
    rng, window = random.Random(0), options["window"]
    source = make_prose(400, 0)
    common_line = make_prose(14, 1)
    texts = ["a" * 300, "a" * window, "ab" * 200, "\0" * 150, "\0" * 170 + "z"]
    for i in range(150):
        start = rng.randrange(len(source))
        length = rng.choice([20, 80, 90, 100, 250])
        texts.append(
            make_prose(3, i)
            + source[start : start + length]
            + common_line
            + make_prose(8, -i)
        )
    texts += ["".join(rng.choices("01", k=400)) for _ in range(20)]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    result = remove_repeats(make_documents_df(spark, texts_by_id.items()), **options)
    assert collect_rows(result.orderBy("doc_id")) == brute_force_remove_repeats(
        texts_by_id, window
    )


def test_remove_repeats_handles_edge_case_rows(spark):
    long_text = make_prose(60_000, 0)
    window_text = "".join(f"{i:02d}" for i in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[5000:9000],
        window_text,
        window_text,
        window_text[:99],
        window_text[99:],
    ]
    texts_by_id = dict(enumerate(texts))
    rows = [
        *texts_by_id.items(),
        (7, window_text),
        (8, "0 lesser"),
        (None, window_text),
    ]
    result = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows), "part", "removed"),
        run_bytes=50_000,
    )
    expected = brute_force_remove_repeats(texts_by_id, 100)
    assert [len(row["kept_bytes"]) for row in expected[7:]] == [100, 0, 99, 1]
    assert collect_rows(result.orderBy("doc_id")) == expected


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir)}
    assert collect_sorted_tuples(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed, kept_bytes in map(
            dict.values, brute_force_remove_repeats(texts, 100)
        )
    ]
