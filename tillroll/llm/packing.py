"""Pack documents into full training sequences with balanced compute cost.

Attention cost is quadratic in document length, so sequences of equal length can differ widely in
cost, and the most expensive sequence determines the duration of a training step. Documents are
therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned by id into shards of a few megabytes, which are packed independently.
This requires one shuffle, mixes the sources, and wastes less than one sequence per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import (
    corpus_size,
    hash_partition_id,
    deduplicate_by_id,
    partition_count,
)
from tillroll.llm.tasks import ship_library
from tillroll.llm.tokens import TOKEN_ID_DTYPE, shared_encoder, tokenizer_file

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_cost double, token_ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens. A layer of width d takes 24 n d^2 + 4 n^2 d FLOPs."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    """A contiguous span of a document's tokens and its position in a packed sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    cost: AttentionCost = AttentionCost(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise documents and pack all tokens into sequences, with one `PIECES_SCHEMA` row per piece.

    ``token_ids`` stores a piece's ids as little-endian unsigned 32-bit integers. A null or empty
    text is encoded as just ``eos_id``, and a long text spans multiple sequences. Length ties are
    broken by ``doc_id``. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the maximum text value. Other columns are ignored.

    Args:
        tokenizer_path: path to a ``tokenizers`` file that is accessible from every executor.
        shard_bytes: bytes of text that one task packs at a time.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    ship_library(documents.sparkSession)
    tokenizer_path = tokenizer_path or tokenizer_file()
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    num_shards = partition_count(corpus_size(texts), shard_bytes)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids, offsets = shared_encoder(tokenizer_path).encode(shard["text"]).token_ids()
        ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )
        lengths = np.diff(offsets)
        pieces = np.array(list(place_by_cost(lengths.tolist(), capacity, cost)))
        doc_idx, start, length, seq_idx, offset = pieces.T
        piece_starts = offsets[doc_idx] + start
        columns = {
            "doc_id": shard["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": lengths[doc_idx],
            "sequence_id": (shard["shard"][0].as_py() << 32) + seq_idx,
            "offset": offset,
            "sequence_cost": np.bincount(seq_idx, cost(length))[seq_idx],
            "token_ids": [
                ids[i : i + n].tobytes()
                for i, n in zip(piece_starts, length, strict=True)
            ],
        }
        return pa.table(columns).take(np.lexsort((offset, seq_idx)))

    sharded = texts.withColumn("shard", hash_partition_id("doc_id", num_shards))
    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECES_SCHEMA)


def place_by_cost(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Piece]:
    """Assign documents, longest first, to the minimum number of sequences that fit their tokens.

    A document is split at each multiple of the capacity, and otherwise only when it does not fit in
    any sequence. It then fills the sequence with the most free space, and the remainder is requeued.
    """
    pending = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(pending)
    # Piece lengths never increase, so a sequence with too little space stays here until one fits.
    space_heap = [
        (-capacity, 0.0, seq_idx)
        for seq_idx in range(partition_count(sum(lengths), capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_length, doc_idx, start = heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, seq_cost, seq_idx = heappop(space_heap)
            heappush(cost_heap, (seq_cost, seq_idx, -neg_free_space))
        seq_cost, seq_idx, free_space = heappop(cost_heap)
        length = min(-neg_length, free_space)
        yield Piece(doc_idx, start, length, seq_idx, capacity - free_space)
        if length < free_space:
            heappush(
                space_heap, (length - free_space, seq_cost + cost(length), seq_idx)
            )
        if length < -neg_length:
            heappush(pending, (neg_length + length, doc_idx, start + length))


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences with ``token_ids``, ``doc_ids`` and ``lengths``.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.rpad(
            ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
    )
