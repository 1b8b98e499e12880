"""Sorted suffix runs: minimiser sampling, serialisation and duplicate window detection.

A window is any ``window`` consecutive bytes of a document. Its anchor (minimiser) is the position
whose next 16 bytes, the prefix, have the smallest hash. Identical windows have their anchors at the
same offset, and about forty adjacent windows share one. It is therefore enough to sort the suffixes
that start at anchors. Each is truncated at the end of its last window and stored with its left
context, which extends back to the start of its first window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from zstandard import ZstdCompressor, ZstdDecompressor

from tillroll.llm import loser_tree
from tillroll.llm.tasks import lengths_to_offsets
from tillroll.llm.words import mix_hashes

PREFIX_BYTES = 16

# The start position of a suffix, and how many bytes its windows extend before and after it.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("before", "<i2"), ("after", "<i2")]
)
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_ENTRY_DTYPE = np.dtype([("place", LOCATION_DTYPE), ("shared", "<i2")])
_WINDOW_BATCH_SIZE = 1 << 16


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield batches of (anchor, first window, last window) positions in concatenated documents."""
    for start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        anchors = start + _find_minimisers(
            data[start : start + _WINDOW_BATCH_SIZE + window - 1], window
        )
        stop = start + len(anchors)
        for doc_end in offsets[
            slice(*np.searchsorted(offsets, [start + 1, stop + window]))
        ]:
            anchors[max(doc_end - window + 1 - start, 0) : doc_end - start] = -1
        bounds = np.concatenate(
            [[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]]
        )
        ranges = np.column_stack(
            [anchors[bounds[:-1]], start + bounds[:-1], start + bounds[1:] - 1]
        )
        yield ranges[ranges[:, 0] >= 0]


def _find_minimisers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the leftmost position with the smallest prefix hash in each window."""
    hashes = np.ndarray(
        len(data) - 3, "<u4", np.ascontiguousarray(data), strides=1
    ).copy()
    for shift in (4, 8):
        hashes *= 0x9E3779B1
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 15)) * 0x85EBCA6B + hashes[
            shift:
        ]
    minima = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
    covered = 1
    num_prefixes = window - PREFIX_BYTES + 1
    while covered < num_prefixes:
        shift = min(covered, num_prefixes - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return minima & ((1 << 31) - 1)


@dataclass(frozen=True)
class Run:
    """Suffixes in lexicographic order. Byte rows are zero-padded beyond the lengths in ``places``.

    Attributes:
        keys: the bytes of each suffix.
        shared: the length of the longest common prefix (LCP) with the previous suffix.
        leads: the left context of each suffix, right-aligned.
    """

    places: np.ndarray
    keys: np.ndarray
    shared: np.ndarray
    leads: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    @property
    def window(self) -> int:
        """The window size in bytes, which is also the maximum suffix length."""
        return self.keys.shape[1]

    @classmethod
    def sort(cls, locations: np.ndarray, contexts: np.ndarray, window: int) -> "Run":
        """Build a sorted run. Contexts start ``window - PREFIX_BYTES`` bytes before each suffix."""
        offset = np.arange(PREFIX_BYTES - window, window, dtype=np.int16)
        in_bounds = (offset >= -locations["before"][:, None]) & (
            offset < locations["after"][:, None]
        )
        leads, keys = np.split(contexts * in_bounds, [window - PREFIX_BYTES], axis=1)
        order = _argsort_bytes(keys)
        keys = keys[order]
        return cls(locations[order], keys, _compute_lcp_lengths(keys), leads[order])

    @classmethod
    def merge(cls, encoded_runs: Sequence[bytes], window: int) -> "Run":
        """Merge front-coded runs with a loser tree."""
        if not encoded_runs:
            return cls.sort(
                np.zeros(0, LOCATION_DTYPE),
                np.zeros((0, 2 * window - PREFIX_BYTES), np.uint8),
                window,
            )
        decompress = ZstdDecompressor().decompress
        entries, tails, leads = zip(
            *(_deserialise_run(decompress(run)) for run in encoded_runs), strict=True
        )
        readers = [
            _decode_entries(*run, window) for run in zip(entries, tails, strict=True)
        ]
        run_ids, lcp_lengths, keys = zip(*loser_tree.merge(readers), strict=True)

        order = np.empty(len(run_ids), np.int64)
        order[np.argsort(np.array(run_ids), kind="stable")] = np.arange(len(run_ids))
        locations = np.concatenate(entries)["place"]
        padded = np.zeros((len(locations), window - PREFIX_BYTES), np.uint8)
        padded[_leading_bytes_mask(locations, window)] = np.frombuffer(
            b"".join(leads), np.uint8
        )
        keys = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, window)
        return cls(
            locations[order], keys, np.array(lcp_lengths, np.int16), padded[order]
        )

    def select(self, indexer: np.ndarray) -> "Run":
        """Filter or reorder the suffixes and recompute their LCP lengths."""
        keys = self.keys[indexer]
        return Run(
            self.places[indexer], keys, _compute_lcp_lengths(keys), self.leads[indexer]
        )

    def split(self, partition_ids: np.ndarray) -> dict[int, bytes]:
        """Return a front-coded run per partition, dropping suffixes with a negative partition id.

        Each suffix is encoded as its LCP length with the previous suffix plus its remaining bytes.
        """
        order = np.argsort(partition_ids, kind="stable")[
            np.count_nonzero(partition_ids < 0) :
        ]
        run, (unique_ids, starts) = self.select(order), np.unique(
            partition_ids[order], return_index=True
        )
        entries = np.empty(len(run), _ENTRY_DTYPE)
        entries["place"], entries["shared"] = run.places, run.shared
        entries["shared"][starts] = 0
        column = np.arange(self.window, dtype=np.int16)
        is_tail = (column >= entries["shared"][:, None]) & (
            column < run.places["after"][:, None]
        )
        tails = np.split(
            run.keys[is_tail], lengths_to_offsets(_tail_lengths(entries))[starts[1:]]
        )
        leads = run.leads[_leading_bytes_mask(run.places, self.window)]
        leads = np.split(leads, lengths_to_offsets(run.places["before"])[starts[1:]])
        parts = zip(np.split(entries, starts[1:]), tails, leads, strict=True)
        compress = ZstdCompressor(level=5).compress
        return {
            int(part_id): compress(_serialise_run(*part))
            for part_id, part in zip(unique_ids, parts)
        }

    def hashes(self, length: int) -> np.ndarray:
        """Return a non-negative hash of the first ``length`` bytes of each suffix."""
        padded = np.zeros((len(self), -(-length // 8) * 8), np.uint8)
        padded[:, :length] = self.keys[:, :length]
        hashes = np.zeros(len(self), np.uint64)
        for word in padded.view("<u8").T:
            hashes = mix_hashes(hashes + word)
        return (hashes >> 1).astype(np.int64)

    def windows(self) -> np.ndarray:
        """Return the number of windows that each suffix represents."""
        return (
            self.places["before"]
            + self.places["after"].astype(np.int64)
            - self.window
            + 1
        )

    def one_per_window(self) -> "Run":
        """Expand the run to one suffix per window, starting at the window's first byte."""
        counts = self.windows()
        suffix_idx = np.repeat(np.arange(len(self)), counts)
        locations = self.places[suffix_idx]
        lookback = locations["before"] - (
            np.arange(len(suffix_idx)) - lengths_to_offsets(counts)[suffix_idx]
        )
        locations["position"] -= lookback.astype(np.int32)
        locations["before"], locations["after"] = 0, self.window
        lead_width = self.window - PREFIX_BYTES
        padded = np.hstack([np.zeros_like(self.leads), self.leads, self.keys])
        contexts = sliding_window_view(padded, lead_width + self.window, axis=1)[
            suffix_idx, lead_width - lookback
        ]
        return Run.sort(locations, contexts, self.window)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of duplicate windows and a mask of suffixes with only duplicate windows.

        A window is a duplicate if it also occurs earlier. Windows that start n bytes before their
        anchors are equal if the last n bytes of their left contexts and the first ``window - n``
        bytes of their suffixes match. Sorting on each makes the matching rows adjacent.
        """
        matches_previous = self.shared >= PREFIX_BYTES
        candidates = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        reversed_leads = self.leads[candidates, ::-1]
        lead_order = _argsort_bytes(reversed_leads)
        suffix_lcp = self.shared[candidates]
        lead_lcp = _compute_lcp_lengths(reversed_leads[lead_order])

        location_order = np.lexsort(
            (self.places["position"][candidates], self.places["doc_id"][candidates])
        )
        lead_rank = np.argsort(lead_order)[location_order]
        candidates = candidates[location_order]
        locations = self.places[candidates]
        min_lookback = self.window - locations["after"]
        max_lookback = locations["before"].copy()
        dup_counts, nearest, farthest = np.zeros((3, len(candidates)), np.int32)
        for lookback in range(max_lookback.max(initial=-1) + 1):
            active = np.flatnonzero(
                (min_lookback <= lookback) & (lookback <= max_lookback)
            )
            suffix_group = np.cumsum(suffix_lcp < self.window - lookback)[
                location_order[active]
            ]
            lead_group = np.cumsum(lead_lcp < lookback)[lead_rank[active]]
            duplicates = active[
                pd.Index(suffix_group * (len(candidates) + 1) + lead_group).duplicated()
            ]
            nearest[duplicates[dup_counts[duplicates] == 0]] = farthest[duplicates] = (
                lookback
            )
            dup_counts[duplicates] += 1

        spans = np.empty(len(candidates), SPAN_DTYPE)
        spans["doc_id"], spans["start"] = (
            locations["doc_id"],
            locations["position"] - farthest,
        )
        spans["end"] = locations["position"] - nearest + self.window
        is_fully_duplicated = np.zeros(len(self), bool)
        is_fully_duplicated[candidates] = dup_counts == self.windows()[candidates]
        return spans[dup_counts > 0], is_fully_duplicated


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans, returning them sorted by document and start."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    # Offset each document into a disjoint range so that one running maximum works for all of them.
    doc_offsets = (
        np.unique(spans["doc_id"], return_inverse=True)[1].astype(np.int64) << 32
    )
    max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    is_group_start = (
        doc_offsets + spans["start"] > np.append(-1, max_end[:-1])[: len(spans)]
    )
    merged = spans[is_group_start]
    merged["end"] = (max_end - doc_offsets)[np.roll(is_group_start, -1)]
    return merged


def _argsort_bytes(rows: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(rows)
        .view(f"S{rows.shape[1]}")
        .ravel()
        .argsort(kind="stable")
    )


def _compute_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.int16)


def _leading_bytes_mask(locations: np.ndarray, window: int) -> np.ndarray:
    return (
        np.arange(window - PREFIX_BYTES, 0, -1, dtype=np.int16)
        <= locations["before"][:, None]
    )


def _tail_lengths(entries: np.ndarray) -> np.ndarray:
    return np.maximum(entries["place"]["after"] - entries["shared"], 0)


def _serialise_run(entries: np.ndarray, tails: np.ndarray, leads: np.ndarray) -> bytes:
    """Serialise a run, byte-transposing the entries for better compression."""
    columns = entries.view(np.uint8).reshape(len(entries), -1).T
    return b"".join([len(entries).to_bytes(4), columns.tobytes(), tails, leads])


def _deserialise_run(payload: bytes) -> tuple[np.ndarray, bytes, bytes]:
    count = int.from_bytes(payload[:4])
    tails_offset = 4 + count * _ENTRY_DTYPE.itemsize
    columns = np.frombuffer(payload[4:tails_offset], np.uint8).reshape(-1, count)
    entries = np.frombuffer(columns.T.tobytes(), _ENTRY_DTYPE)
    leads_offset = tails_offset + int(_tail_lengths(entries).sum())
    return entries, payload[tails_offset:leads_offset], payload[leads_offset:]


def _decode_entries(
    entries: np.ndarray, tails: bytes, window: int
) -> Iterator[tuple[int, bytes]]:
    key, start = b"", 0
    ends = np.cumsum(_tail_lengths(entries)).tolist()
    for lcp_length, end in zip(entries["shared"].tolist(), ends, strict=True):
        key = (key[:lcp_length] + tails[start:end]).ljust(window, b"\0")
        start = end
        yield lcp_length, key
