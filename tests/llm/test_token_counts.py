"""Test initial and incrementally updated token counts against full-text tokenization."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.compare import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tillroll.llm.corpus import read_table
from tillroll.llm.quality_rules import clean_lines
from tillroll.llm.queries import tokens_after_cleaning
from tillroll.llm.token_counts import SegmentTree, TokenCounter, with_edits
from tillroll.llm.tokens import Encoder, shared_encoder, tokenizer_file

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = ["a", "the", "é", "中", "😀", "'s", "1", ".", "!,"]
TEXT_FRAGMENTS += [" ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u0301"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def counts(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return list(map(len, encodings))


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join)
    )
)
@settings(deadline=None, max_examples=200)
def test_pre_token_encoding_matches_full_text_encoding(path, tokenizer, texts):
    ids, offsets = shared_encoder(path).encode(pa.array(texts, pa.string())).token_ids()
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_rejects_tokenizer_whose_tokens_span_words(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="white space"):
        Encoder(str(tmp_path / "whole.json"))


def test_segment_tree_maintains_sums_after_shrinking_and_growing():
    tree = SegmentTree.over(np.array([[5, 1], [3, 2], [4, 3]]))
    assert [tree.locate(offset) for offset in (-1, 5, 99)] == [
        (0, 0, 5),
        (1, 5, 8),
        (2, 8, 12),
    ]
    tree.replace(0, 2, np.array([[2, 10]]))
    assert (tree.characters, tree.tokens, tree.locate(2)) == (6, 13, (2, 2, 6))
    tree.replace(0, 1, np.array([[1, 1]] * 5))
    assert (tree.characters, tree.tokens, tree.locate(5)) == (9, 8, (5, 5, 9))


def test_counts_stay_exact_across_edit_batches(spark, path, tokenizer):
    rng = random.Random(1)
    counter = TokenCounter(path, leaf_size=2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))) for _ in range(400)
    ]
    counts_df = counter.count(make_documents_df(spark, enumerate(texts)))
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            edit_starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randrange(5)))
            )
            for start, limit in reversed(
                list(zip(edit_starts, [*edit_starts[1:], len(text)]))
            ):
                end = min(limit, start + rng.choice([0, 1, 2, 30]))
                replacement = "".join(
                    rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 40]))
                )
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = counter.edit(
            with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA))
        )
    rows = collect_rows(counts_df.orderBy("doc_id"))
    assert [row["text"] for row in rows] == texts
    assert [row["n_tokens"] for row in rows] == counts(tokenizer, texts)


def test_counter_handles_edge_case_rows_and_edits(spark, path, tokenizer):
    long_text = make_prose(50_000, 0)
    counter = TokenCounter(path)
    texts = [*EDGE_CASE_TEXTS, long_text, "abc def", "abc def", "stale"]
    edits = [
        (0, 0, 0, "into nothing"),
        (6, 1000, 1004, "x y"),
        *[(7, -5, 1, "A")] * 2,
        (7, 5, 99, None),
        (7, None, 2, "skipped"),
        (8, 1, 5, "-"),
        (8, 2, 6, "+"),
    ]
    documents = make_documents_df(
        spark, [*enumerate(texts), (8, "abc def"), (None, "no id")]
    )
    counts_df = counter.count(with_conflicting_columns(documents, "n_tokens", "edits"))
    counts_df = counts_df.withColumn(
        "text", F.replace("text", F.lit("stale"), F.lit("is fresh"))
    )
    counts_df = counts_df.withColumn(
        "token_tree", F.when(F.col("doc_id") != 4, F.col("token_tree"))
    )
    rows = collect_rows(
        counter.edit(with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA)))
    )
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(texts) + 2
    assert [row["n_tokens"] for row in rows] == counts(
        tokenizer, [row["text"] for row in rows]
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert [rows_by_id[doc_id]["text"] for doc_id in (0, 7, 8)] == [
        "into nothing",
        "Abc d",
        "a-+f",
    ]
    assert rows_by_id[6]["text"] == f"{long_text[:1000]}x y{long_text[1004:]}"
    assert 0 < rows_by_id[6]["reencoded_chars"] < 400
    assert rows_by_id[5]["reencoded_chars"] == 0


def test_counts_match_tokenizer_before_and_after_cleaning(spark, sample_dir):
    cleaned_df = clean_lines(read_table(spark, sample_dir, "documents"))
    rows = collect_rows(
        tokens_after_cleaning(spark, sample_dir).join(cleaned_df, "doc_id", "full")
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for count_col, text_col in (("n_tokens", "text"), ("n_clean_tokens", "clean_text")):
        assert [row[count_col] for row in rows] == counts(
            tokenizer, [row[text_col] for row in rows]
        )
    reencoded_chars, total_chars = (
        sum(row[name] for row in rows) for name in ("reencoded_chars", "n_chars")
    )
    assert 0 < reencoded_chars < total_chars / 50
