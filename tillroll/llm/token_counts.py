"""Exact token counts, updated incrementally after edits without re-tokenising whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and each node stores the
character and token counts of its subtree. An edit is located using the character counts. Only the
affected leaves, including one character of context on each side, are re-encoded, and the new counts
are propagated to the root. The tree is a regular column, intended to be stored with the document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tasks import lengths_to_offsets, with_computed_columns
from tillroll.llm.tokens import shared_encoder, tokenizer_file

_COUNTED_SCHEMA = "n_tokens long, token_tree binary"
_EDITED_SCHEMA = f"text string, {_COUNTED_SCHEMA}, n_edits long, reencoded_chars long"


class Edit(NamedTuple):
    """A replacement of the code points in the range ``[start, end)``."""

    start: int
    end: int
    replacement: str


class SegmentTree:
    """Character and token counts per node. Node 1 is the root; node n has children 2n, 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of (character count, token count)."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree.replace(0, capacity, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialise a tree from the bytes of its ``nodes`` array."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def characters(self) -> int:
        """The length of the text."""
        return int(self.nodes[1, 0])

    @property
    def tokens(self) -> int:
        """The number of tokens in the text."""
        return int(self.nodes[1, 1])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing, or nearest to, ``position``."""
        position = max(0, min(position, self.characters - 1))
        capacity = len(self.nodes) // 2
        char_counts = self.nodes[:, 0]
        node, start = 1, 0
        while node < capacity:
            node *= 2
            if position >= start + char_counts[node]:
                node, start = node + 1, start + int(char_counts[node])
        return node - capacity, start, start + int(char_counts[node])

    def replace(self, start: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaves in ``[start, stop)`` and update their ancestors' counts.

        If the new leaves do not fit in that range, the tree is rebuilt from the leaf counts.
        """
        nodes, capacity = self.nodes, len(self.nodes) // 2
        low, high = capacity + start, capacity + stop
        if len(leaves) > high - low:
            spliced = np.concatenate(
                [nodes[capacity:low], leaves, nodes[high:][nodes[high:, 0] > 0]]
            )
            self.nodes = self.over(spliced).nodes
            return
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _Region:
    """A contiguous range of leaves, with its character range and the edits it contains."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens, excluding special tokens, and updates the counts incrementally after edits.

    Rows are processed independently: duplicate rows get identical results, nulls in other columns
    have no effect, and texts are never truncated. A null text is treated as empty, with no tokens.

    Attributes:
        tokenizer: the path of a ``tokenizers`` file that every executor can read.
        leaf_size: pre-tokens per leaf. Smaller leaves mean larger trees and less re-encoding.
    """

    tokenizer: str = field(default_factory=tokenizer_file)
    leaf_size: int = 16

    def count(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and the ``token_tree`` column required by `edit`."""
        return with_computed_columns(
            documents,
            lambda batch: _serialise_trees(self._trees(batch["text"])),
            _COUNTED_SCHEMA,
        )

    def edit(self, counted_df: DataFrame) -> DataFrame:
        """Apply each row's ``edits`` to its ``text``, ``n_tokens`` and ``token_tree``.

        ``edits`` is an array of (``start``, ``end``, ``replacement``) structs, with positions in
        code points of the input text. It is replaced by ``n_edits`` and ``reencoded_chars``.

        Positions are clamped to the text. Edits are sorted by those fields, and if two overlap, the
        later one is trimmed. Duplicate edits are applied once, edits with a null position are
        skipped, and a null replacement deletes the range. If a row's tree is null or does not match
        the text length, it is rebuilt first.
        """
        return with_computed_columns(
            counted_df, self._edit, _EDITED_SCHEMA, drop=["edits"]
        )

    def count_and_edit(
        self, documents: DataFrame, find_edits: Callable[[pa.Array], pa.Array]
    ) -> DataFrame:
        """Run `count`, then `edit` with the edits that ``find_edits`` returns for the texts.

        This uses one Python worker per task, whereas chaining the steps would need three.
        The original count is returned as ``n_tokens_before``.
        """

        def count_and_edit_batch(batch: pa.RecordBatch) -> dict[str, object]:
            texts = batch["text"]
            counts = _serialise_trees(self._trees(texts))
            edit_batch = pa.record_batch(
                counts | {"text": texts, "edits": find_edits(texts)}
            )
            return self._edit(edit_batch) | {"n_tokens_before": counts["n_tokens"]}

        return with_computed_columns(
            documents, count_and_edit_batch, f"{_EDITED_SCHEMA}, n_tokens_before long"
        )

    def _edit(self, batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch["text"].fill_null("").to_pylist()
        trees = self._restore(texts, batch["token_tree"].to_pylist())
        edits = list(map(_sort_edits, batch["edits"].to_pylist(), map(len, texts)))
        # Process regions in reverse so that growing a tree does not shift pending leaf indices.
        regions = [
            (row, region)
            for row, tree in enumerate(trees)
            for region in reversed(_find_affected_regions(tree, edits[row]))
        ]
        region_texts = [
            _apply_edits(texts[row], r.edits, r.start, r.end) for row, r in regions
        ]
        reencoded_chars = np.zeros(len(texts), np.int64)
        new_leaves = self._leaves(pa.array(region_texts, pa.large_string()))
        for (row, region), leaves in zip(regions, new_leaves, strict=True):
            trees[row].replace(region.first_leaf, region.last_leaf + 1, leaves)
            reencoded_chars[row] += leaves[:, 0].sum()
        return _serialise_trees(trees) | {
            "text": list(map(_apply_edits, texts, edits)),
            "n_edits": list(map(len, edits)),
            "reencoded_chars": reencoded_chars,
        }

    def _restore(
        self, texts: list[str], serialised: list[bytes | None]
    ) -> list[SegmentTree]:
        trees = [nodes and SegmentTree.from_bytes(nodes) for nodes in serialised]
        stale = [
            i
            for i, tree in enumerate(trees)
            if not tree or tree.characters != len(texts[i])
        ]
        rebuilt = self._trees(pa.array([texts[i] for i in stale])) if stale else []
        for row, tree in zip(stale, rebuilt, strict=True):
            trees[row] = tree
        return trees

    def _trees(self, texts: pa.Array) -> list[SegmentTree]:
        return list(map(SegmentTree.over, self._leaves(texts)))

    def _leaves(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's character and token counts per group of ``leaf_size`` pre-tokens."""
        pre_tokens = shared_encoder(self.tokenizer).encode(texts)
        prefix_sums = np.column_stack(
            [lengths_to_offsets(sizes) for sizes in pre_tokens.sizes().T]
        )
        for start, stop in zip(
            pre_tokens.offsets[:-1], pre_tokens.offsets[1:], strict=True
        ):
            bounds = prefix_sums[
                np.append(np.arange(start, stop, self.leaf_size), stop)
            ]
            yield bounds[1:] - bounds[:-1]


def with_edits(counted_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect distinct edits by ``doc_id`` and left join them as the ``edits`` array column.

    ``edits`` must have ``doc_id``, ``start``, ``end`` and ``replacement`` columns.
    """
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct(*Edit._fields)).alias("edits")
    )
    return counted_df.drop("edits").join(edits_by_doc, "doc_id", "left")


def _serialise_trees(trees: list[SegmentTree]) -> dict[str, object]:
    return {
        "n_tokens": [tree.tokens for tree in trees],
        "token_tree": [tree.nodes.tobytes() for tree in trees],
    }


def _sort_edits(given: list[dict | None] | None, length: int) -> list[Edit]:
    distinct_edits = {
        Edit(edit["start"], edit["end"], edit.get("replacement") or "")
        for edit in given or ()
        if edit and edit["start"] is not None and edit["end"] is not None
    }
    edits, last_end = [], 0
    for start, end, replacement in sorted(distinct_edits):
        start = min(max(start, last_end), length)
        last_end = min(max(end, start), length)
        edits.append(Edit(start, last_end, replacement))
    return edits


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[_Region]:
    """Group edits into the leaf ranges that must be re-encoded.

    A pre-token boundary depends on the character on each side, so both neighbours are included.
    """
    regions: list[_Region] = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit.start - 1)
        if not regions or regions[-1].last_leaf < first_leaf:
            regions.append(_Region(first_leaf, start))
        region = regions[-1]
        region.last_leaf, _, region.end = tree.locate(edit.end)
        region.edits.append(edit)
    return regions


def _apply_edits(
    text: str, edits: list[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with the edits applied. All edits must be within that range."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])
