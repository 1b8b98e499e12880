"""Build shingle sets and their prefix-filter signatures under several global shingle orderings.

If two sets are similar, their prefixes overlap under any common ordering. The first ordering is by
ascending frequency; the others are independent random permutations. All of them put shingles unique
to one text first, so most texts have prefixes that match no other text and are pruned immediately.

Shingle frequencies are counted over all distinct texts in a distributed table of hash slots,
partitioned by slot range. Each shard sends pre-aggregated counts and receives the global totals, so
even a shingle found in every text costs only one entry per shard. Slot collisions overestimate
frequencies, which affects the orderings but not the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from tillroll.llm.corpus import (
    hash_partition_id,
    partition_count,
    text_key,
    text_or_empty,
)
from tillroll.llm.tasks import (
    arrow_schema,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ship_library,
    segment_sums,
)
from tillroll.llm.words import Words, mix_hashes

BITMAP_WORDS = 16

_RANGE_BITS = 24
_SLOT_BYTES = _RANGE_BITS // 8
_MAX_CACHED_TEXTS = 500_000

_COUNTS_SCHEMA = "shard long, range long, slots binary, counts binary"
_TOTALS_SCHEMA = "shard long, range long, commonness binary"
_SIGNATURES_SCHEMA = (
    "text_key binary, size long, unshared long, prefix array<long>, "
    "other_prefixes array<array<int>>, bitmap array<long>, shared array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the number of orderings used for prefix filtering.

    Attributes:
        words: shingle length in words. ASCII letters are lowercased before shingling.
        threshold: minimum Jaccard similarity, interpreted as an exact decimal.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Words and orders must be positive, and the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that a similar set can lack, plus one."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1


def signatures(
    documents: DataFrame,
    similarity: SimilarityConfig,
    corpus_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Compute one signature per distinct text, keyed by ``text_key``.

    A signature holds the shingle set's ``size`` and the number of ``unshared`` shingles, which are
    unique to that text. If those do not fill the prefix, it also holds the rest of its ``prefix``
    and ``other_prefixes``, all its ``shared`` shingles, and a ``bitmap``. Each shared shingle
    toggles one bit, so the Hamming distance between two bitmaps is a lower bound on the size of
    the symmetric difference of their shared shingles.
    """
    ship_library(documents.sparkSession)
    num_slots = max(corpus_bytes, 1 << _RANGE_BITS)
    schema = arrow_schema(_SIGNATURES_SCHEMA)

    def count_shingles(texts: pa.Table) -> pa.Table:
        return _Shard(texts, similarity, num_slots).counts()

    def build_signatures(texts: pa.Table, totals: pa.Table) -> pa.Table:
        log_counts, _ = flatten_bytes(totals.sort_by("range")["commonness"])
        rows = _Shard(texts, similarity, num_slots).signatures(log_counts)
        return pa.Table.from_pylist(list(rows), schema)

    shards = (
        documents.select(
            text_key().alias("text_key"), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(_deduplicate_and_compress, "text_key binary, text binary")
        .withColumn(
            "shard",
            hash_partition_id("text_key", partition_count(corpus_bytes, shard_bytes)),
        )
        .groupBy("shard")
    )
    totals = (
        shards.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(_aggregate_slot_counts, _TOTALS_SCHEMA)
    )
    return shards.cogroup(totals.groupBy("shard")).applyInArrow(
        build_signatures, _SIGNATURES_SCHEMA
    )


class _Shard:
    """Shingle sets of one shard's distinct texts, stored as a flat array with offsets."""

    def __init__(self, texts: pa.Table, similarity: SimilarityConfig, slots: int):
        self.number = texts["shard"][0]
        self.similarity = similarity
        texts_by_key = dict(
            zip(texts["text_key"].to_numpy(), texts["text"].to_numpy(), strict=True)
        )
        self.keys = list(texts_by_key)
        decompressed = pa.array(
            map(ZstdDecompressor().decompress, texts_by_key.values()), pa.large_binary()
        )
        words = Words.of(pc.ascii_lower(decompressed.view(pa.large_string())))
        hashes, offsets = words.shingles(similarity.words)
        shingle_sets = [
            pd.unique(shingles) for shingles in np.split(hashes, offsets[1:-1])
        ]
        self.shingles = np.concatenate(shingle_sets)
        self.offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        self.slots = (self.shingles % slots).astype(np.int64)

    def counts(self) -> pa.Table:
        """Return one row per slot range with its sorted occupied slots and their counts."""
        slots, counts = np.unique(self.slots, return_counts=True)
        ranges, starts = np.unique(slots >> _RANGE_BITS, return_index=True)
        offsets = np.append(starts, len(slots))
        local_slots = slots.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :_SLOT_BYTES]
        return pa.table(
            {
                "shard": pa.repeat(self.number, len(ranges)),
                "range": ranges,
                "slots": to_binary_array(local_slots, offsets),
                "counts": to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def signatures(self, slot_log_counts: np.ndarray) -> Iterator[dict]:
        """Yield each text's signature, given log-scaled totals in the slot order of `counts`."""
        log_counts = slot_log_counts[np.unique(self.slots, return_inverse=True)[1]]
        sizes = np.diff(self.offsets)
        unshared_counts = segment_sums(log_counts == 0, self.offsets)
        shared_prefix_lengths = (
            np.minimum(self.similarity.prefix_length(sizes), sizes) - unshared_counts
        )
        for index, key in enumerate(self.keys):
            signature = {
                "text_key": key,
                "size": sizes[index],
                "unshared": unshared_counts[index],
            }
            if shared_prefix_lengths[index] > 0:
                start, stop = self.offsets[index : index + 2]
                shared_indices = start + np.flatnonzero(log_counts[start:stop])
                signature |= self._filters(
                    self.shingles[shared_indices],
                    log_counts[shared_indices],
                    shared_prefix_lengths[index],
                )
            yield signature

    def _filters(
        self, shared_shingles: np.ndarray, log_counts: np.ndarray, prefix_length: int
    ) -> dict:
        rarest_first = shared_shingles[np.lexsort((shared_shingles, log_counts))].view(
            np.int64
        )
        random_orders = (
            mix_hashes(shared_shingles + seed)
            for seed in range(1, self.similarity.orders)
        )
        num_bits = 64 * BITMAP_WORDS
        toggle_counts = np.bincount(rarest_first % num_bits, minlength=num_bits)
        return {
            "prefix": rarest_first[:prefix_length],
            # Truncating ranks to 32 bits is safe: a collision only adds a false-positive candidate.
            "other_prefixes": [
                np.sort(ranks)[:prefix_length].astype(np.int32)
                for ranks in random_orders
            ],
            "bitmap": np.packbits(toggle_counts % 2).view(np.int64),
            "shared": rarest_first,
        }


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce shuffle size by skipping texts this task recently emitted and compressing the rest."""
    compress = ZstdCompressor(level=3).compress
    seen_keys = set()
    for batch in batches:
        if len(seen_keys) > _MAX_CACHED_TEXTS:
            seen_keys.clear()
        texts = dict(zip(batch["text_key"].to_pylist(), batch["text"], strict=True))
        new_texts = {
            key: compress(text.as_py())
            for key, text in texts.items()
            if key not in seen_keys
        }
        seen_keys.update(new_texts)
        columns = (
            pa.array(values, pa.binary())
            for values in (new_texts.keys(), new_texts.values())
        )
        yield pa.record_batch(list(columns), batch.column_names)


def _aggregate_slot_counts(asked: pa.Table) -> pa.Table:
    """Sum a range's slot counts across shards and return log-scaled totals (0 for a total of 1)."""
    counts, offsets = flatten_bytes(asked["counts"])
    padded = np.zeros((len(counts), 4), np.uint8)
    padded[:, :_SLOT_BYTES] = flatten_bytes(asked["slots"])[0].reshape(-1, _SLOT_BYTES)
    slots = padded.view("<u4").ravel()
    totals = np.zeros(1 << _RANGE_BITS, np.float32)
    np.add.at(totals, slots, counts.astype(np.float32))
    log_counts = np.ceil(2 * np.log2(totals[slots])).astype(np.uint8)
    return asked.select(["shard", "range"]).append_column(
        "commonness", to_binary_array(log_counts, offsets)
    )
