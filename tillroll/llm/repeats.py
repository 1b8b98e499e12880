"""Exact substring deduplication using a distributed merge sort of suffixes.

Tasks sort the suffixes of a few megabytes of text into runs (see `suffix_runs`) and shuffle them
front-coded, partitioned by prefix hash. Each bucket merges its runs with a loser tree into a slice
of the suffix array, whose longest common prefix (LCP) lengths identify the repeats.

- A suffix whose windows are all duplicates is reported once detected and is not shuffled further.
- A run is split into at most ``fan_out`` partitions. Reaching more buckets takes several shuffles,
  so no task merges much more than one run's worth of data, regardless of corpus size.
- To handle skew, a prefix too frequent for one bucket is expanded to one suffix per window and
  partitioned by the hash of the full window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from tillroll.llm.corpus import (
    corpus_size,
    hash_partition_id,
    deduplicate_by_id,
    partition_count,
    text_or_empty,
)
from tillroll.llm.suffix_runs import (
    PREFIX_BYTES,
    LOCATION_DTYPE,
    SPAN_DTYPE,
    Run,
    find_anchors,
    merge_spans,
)
from tillroll.llm.tasks import (
    arrow_schema,
    flatten_bytes,
    ship_library,
    slice_text_batches,
    with_computed_columns,
)
from tillroll.llm.words import mix_hashes

# Hot prefixes are estimated from a sample, which only affects partitioning. This limit caps the
# list at 8 MB, and any prefix it excludes accounts for less than a millionth of the suffixes.
MAX_HOT_PREFIXES = 1 << 20
_HOT_PREFIX_MIN_COUNT = 50

_MESSAGES_SCHEMA = "node long, run binary, spans binary"
_SPANS_SCHEMA = "doc_id long, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    run_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Texts are UTF-8 encoded. Windows may
    overlap, never cross document boundaries, and are all evaluated against the original input.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    and the remaining ``kept_bytes``. A range may split a multi-byte character; use
    ``make_valid_utf8`` to repair the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Long texts
    are processed in full across several runs. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the greatest text. Other columns are ignored.

    Args:
        run_bytes: bytes of text that a task sorts or merges at a time.
    """
    if not PREFIX_BYTES < window < 1 << 14 or fan_out < 2:
        raise ValueError(
            f"The window must be from {PREFIX_BYTES + 1} to 16383, and fan_out at least 2"
        )
    ship_library(documents.sparkSession)
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("text", text_or_empty().cast("binary"))
    num_partitions = partition_count(corpus_size(texts), run_bytes)
    spans = _MergeSort.over(num_partitions, window, run_bytes, fan_out).repeated_spans(
        texts
    )
    return _remove_spans(texts, spans, num_partitions)


@dataclass(frozen=True)
class _MergeSort:
    """Distributed merge sort over a butterfly network of ``radix ** levels`` nodes.

    A run starts at a random node. Each shuffle replaces one digit of a suffix's node id with the
    corresponding digit of its hash, so suffixes with the same hash end up on the same node.
    """

    window: int
    run_bytes: int
    radix: int
    levels: int
    hot_heads: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def over(
        cls, num_nodes: int, window: int, run_bytes: int, fan_out: int
    ) -> "_MergeSort":
        levels = 1
        while fan_out**levels < num_nodes:
            levels += 1
        return cls(window, run_bytes, ceil(num_nodes ** (1 / levels)), levels)

    @property
    def run_length(self) -> int:
        """Expected number of suffixes in ``run_bytes`` of text."""
        return ceil(2 * self.run_bytes / (self.window - PREFIX_BYTES + 2))

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) of all repeats."""
        sorter = replace(self, hot_heads=self._find_hot_heads(texts))
        # Sort for determinism, so a retried task sends the same data to each node.
        messages = texts.sortWithinPartitions("doc_id").mapInArrow(
            sorter._sort_and_send, _MESSAGES_SCHEMA
        )
        for level in range(1, self.levels):
            messages = sorter._exchange(messages, level)
        return messages.groupBy("node").applyInArrow(
            lambda group: sorter._finish(group), _SPANS_SCHEMA
        )

    def _find_hot_heads(self, texts: DataFrame) -> np.ndarray:
        """Return the hashes of prefixes shared by roughly ``run_length / 2`` or more suffixes."""
        hot_threshold = self.run_length / 2
        # Sample suffixes too; otherwise a single document could make any of its prefixes look hot.
        fraction = min(1.0, _HOT_PREFIX_MIN_COUNT / hot_threshold) ** 0.5

        def sample_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in self._runs(batches):
                is_sampled = np.random.default_rng(0).random(len(run)) < fraction
                yield pa.record_batch({"head": run.hashes(PREFIX_BYTES)[is_sampled]})

        hot_prefixes = (
            texts.sample(fraction=fraction, seed=0)
            .mapInArrow(sample_prefixes, "head long")
            .groupBy("head")
            .count()
            .filter(F.col("count") >= hot_threshold * fraction**2)
        )
        return (
            hot_prefixes.orderBy(F.desc("count"))
            .limit(MAX_HOT_PREFIXES)
            .toArrow()["head"]
            .to_numpy()
        )

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
        lookback = self.window - PREFIX_BYTES
        for batch in slice_text_batches(batches, self.run_bytes):
            data, offsets = flatten_bytes(batch["text"])
            contexts = sliding_window_view(
                np.pad(data, (lookback, self.window)), lookback + self.window
            )
            for block in _coalesce_blocks(
                find_anchors(data, offsets, self.window), 2 * self.run_length
            ):
                anchor, first_start, last_start = block.T
                doc_index = np.searchsorted(offsets, anchor, "right") - 1
                locations = np.empty(len(anchor), LOCATION_DTYPE)
                locations["doc_id"] = batch["doc_id"].to_numpy()[doc_index]
                locations["position"] = anchor - offsets[doc_index]
                locations["before"], locations["after"] = (
                    anchor - first_start,
                    last_start + self.window - anchor,
                )
                yield Run.sort(locations, contexts[anchor], self.window)

    def _sort_and_send(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in self._runs(batches):
            spans, is_duplicate = run.repeats()
            is_hot = np.isin(run.hashes(PREFIX_BYTES), self.hot_heads)
            yield self._send(
                run, is_duplicate | is_hot, spans, self._random_node(run), 0
            )
            hot_indices = np.flatnonzero(is_hot & ~is_duplicate)
            chunk_size = ceil(self.run_length / (self.window - PREFIX_BYTES))
            for start in range(0, len(hot_indices), chunk_size):
                windows = run.select(
                    hot_indices[start : start + chunk_size]
                ).one_per_window()
                spans, is_duplicate = windows.repeats()
                yield self._send(
                    windows, is_duplicate, spans, self._random_node(windows), 0
                )

    def _exchange(self, messages: DataFrame, level: int) -> DataFrame:
        def merge_and_forward(group: pa.Table) -> pa.Table:
            return pa.table(
                self._send(*self._merge(group), group["node"][0].as_py(), level)
            )

        return messages.groupBy("node").applyInArrow(
            merge_and_forward, _MESSAGES_SCHEMA
        )

    def _finish(self, messages: pa.Table) -> pa.Table:
        spans = merge_spans(self._merge(messages)[-1])
        return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})

    def _merge(self, messages: pa.Table) -> tuple[Run, np.ndarray, np.ndarray]:
        run = Run.merge(messages["run"].drop_null().to_pylist(), self.window)
        spans, is_duplicate = run.repeats()
        return (
            run,
            is_duplicate,
            np.concatenate(
                [spans, flatten_bytes(messages["spans"])[0].view(SPAN_DTYPE)]
            ),
        )

    def _send(
        self,
        run: Run,
        is_excluded: np.ndarray,
        spans: np.ndarray,
        node: int,
        level: int,
    ) -> pa.RecordBatch:
        """Partition a run across the next level's nodes, forwarding the spans found so far."""
        hashes = run.hashes(PREFIX_BYTES)
        stride = self.radix**level
        is_hot = np.isin(hashes, self.hot_heads)
        hashes[is_hot] = run.select(is_hot).hashes(self.window)
        target_nodes = (
            node
            + (hashes // stride % self.radix - node // stride % self.radix) * stride
        )
        partitions = run.split(np.where(is_excluded, -1, target_nodes)) or {node: None}
        span_payloads = [
            chunk.tobytes()
            for chunk in np.array_split(merge_spans(spans), len(partitions))
        ]
        runs = pa.array(partitions.values(), pa.binary())
        return pa.record_batch(
            {"node": list(partitions), "run": runs, "spans": span_payloads}
        )

    def _random_node(self, run: Run) -> int:
        return int(mix_hashes(run.places.view("<u8")).sum()) % self.radix**self.levels


def _coalesce_blocks(
    blocks: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate blocks into chunks of at least ``min_rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for block in blocks:
        buffer = [*buffer, block]
        num_rows = num_rows + len(block)
        if num_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _remove_spans(texts: DataFrame, spans: DataFrame, num_partitions: int) -> DataFrame:
    """Cogroup compressed texts with their spans and remove those byte ranges."""
    schema = arrow_schema(_RESULT_SCHEMA)

    def compress(batch: pa.RecordBatch) -> dict[str, object]:
        return {
            "text": list(
                map(ZstdCompressor(level=3).compress, batch["text"].to_pylist())
            )
        }

    def remove_ranges(compressed: pa.Table, span_table: pa.Table) -> pa.Table:
        columns = [span_table[name].to_numpy() for name in SPAN_DTYPE.names]
        ranges_by_doc: dict[int, list[tuple[int, int]]] = {}
        for doc_id, start, end in merge_spans(
            np.rec.fromarrays(columns, SPAN_DTYPE)
        ).tolist():
            ranges_by_doc.setdefault(doc_id, []).append((start, end))
        rows = []
        decompressed = map(
            ZstdDecompressor().decompress, compressed["text"].to_pylist()
        )
        for doc_id, text in zip(
            compressed["doc_id"].to_pylist(), decompressed, strict=True
        ):
            ranges = ranges_by_doc.get(doc_id, [])
            bounds = [0, *(bound for span in ranges for bound in span), len(text)]
            kept_bytes = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
            rows.append((doc_id, len(text), ranges, kept_bytes))
        return pa.table(list(zip(*rows, strict=True)), schema=schema)

    def group_by_partition(df: DataFrame):
        return df.withColumn(
            "part", hash_partition_id("doc_id", num_partitions)
        ).groupBy("part")

    cogrouped = group_by_partition(
        with_computed_columns(texts, compress, "text binary")
    ).cogroup(group_by_partition(spans))
    return cogrouped.applyInArrow(remove_ranges, _RESULT_SCHEMA)
