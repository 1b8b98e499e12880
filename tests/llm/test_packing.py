"""Tests for sequence packing: lossless token id round trips, fill rate and cost balancing."""

import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tillroll.llm.packing import (
    AttentionCost,
    pack_documents,
    build_padded_sequences,
    place_by_cost,
)
from tillroll.llm.queries import packed_pieces, with_checksum
from tillroll.llm.tokens import tokenizer_file


def assert_valid_packing(
    pieces: list[dict], texts: dict[int, str | None], capacity: int
) -> list[int]:
    """Assert each token is packed exactly once with no gaps, and return the sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*e.ids, 1], "<u4")
        for doc_id, e in zip(texts, encoded, strict=True)
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], doc_offsets[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # With sequences [6] and [4, 3], the second has more tokens but costs less, so it gets the 2.
    pieces = place_by_cost([2, 6, 3, 4], 10, AttentionCost(linear=0, quadratic=1))
    assert [(p.length, p.sequence, p.offset) for p in pieces] == [
        (6, 0, 0),
        (4, 1, 0),
        (3, 1, 4),
        (2, 1, 7),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    pieces = place_by_cost([7, 7, 6], 10, AttentionCost())
    assert [(p.document, p.start, p.length) for p in pieces] == [
        (0, 0, 7),
        (1, 0, 7),
        (2, 0, 3),
        (2, 3, 3),
    ]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40), st.integers(1, 20))
@settings(deadline=None)
def test_placement_is_greedy_and_uses_fewest_sequences(lengths, capacity):
    cost = AttentionCost(quadratic=1)
    n_sequences = ceil(sum(lengths) / capacity)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    placed = [0] * len(lengths)
    for piece in place_by_cost(lengths, capacity, cost):
        eligible_costs = [
            costs[s] for s in range(n_sequences) if used[s] + piece.length <= capacity
        ]
        assert (costs[piece.sequence], piece.offset) == (
            min(eligible_costs),
            used[piece.sequence],
        )
        used[piece.sequence] += piece.length
        costs[piece.sequence] += cost(piece.length)
        placed[piece.document] += piece.length
    assert placed == lengths


def test_costs_are_more_balanced_than_sequential_packing():
    rng = random.Random(0)
    cost = AttentionCost(quadratic=0.01)
    lengths = [min(1000, ceil(rng.lognormvariate(5, 1))) for _ in range(2000)]
    _, _, piece_lengths, sequence_ids, _ = np.array(
        list(place_by_cost(lengths, 2048, cost))
    ).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    sequential_costs = np.bincount(boundaries[:-1] // 2048, cost(np.diff(boundaries)))[
        :-1
    ]
    balanced_costs = np.bincount(sequence_ids, cost(piece_lengths))
    assert balanced_costs.max() < 0.75 * sequential_costs.max()
    assert balanced_costs.std() < 0.5 * sequential_costs.std()


def test_edge_case_documents_are_packed_exactly_once(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, make_prose(30_000, 0), "tie", "tie", "x" * 5000])
    )
    rows = [
        *texts.items(),
        (7, "tie"),
        (8, "a lesser text"),
        (8, None),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows), "start")
    pieces = pack_documents(documents, capacity=64, shard_bytes=60_000)
    assert_valid_packing(collect_rows(with_checksum(pieces)), texts, 64)


def test_result_is_independent_of_partitioning(spark):
    documents = make_documents_df(
        spark, [(i, make_prose(10 + i % 7, i)) for i in range(60)]
    )
    original, repartitioned = (
        collect_sorted_tuples(pack_documents(df, capacity=100, shard_bytes=2000))
        for df in (documents, documents.repartition(5))
    )
    assert original == repartitioned


@pytest.mark.parametrize(("text", "padded"), [("a a a", 4), ("a a a a", 10)])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, padded):
    pieces = pack_documents(make_documents_df(spark, [(5, text)]), capacity=10)
    (sequence,) = collect_rows(build_padded_sequences(pieces, capacity=10, pad_id=7))
    ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
    length = len(text.split()) + 1
    assert (sequence["doc_ids"], sequence["lengths"]) == ([5], [length])
    assert ids[length - 1 :] == [1] + [7] * (padded - length)


def test_packs_full_table_with_minimal_padding(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir)}
    lengths = assert_valid_packing(
        collect_rows(packed_pieces(spark, sample_dir)), texts, 2048
    )
    assert sum(lengths) > 0.995 * 2048 * len(lengths)
