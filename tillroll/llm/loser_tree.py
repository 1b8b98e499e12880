"""K-way merge of sorted string runs using an LCP-aware loser tree.

Each string carries the length of its longest common prefix (LCP) with its predecessor in the run.
Each tree node stores the loser of its comparison and the loser's LCP with the winner. Of two strings
with the same predecessor, the one with the longer LCP sorts first. Most comparisons therefore read
no bytes, and the rest skip the known common prefix (Bingmann, Eberle and Sanders, 2017).
"""

from collections.abc import Iterator, Sequence

# Sentinel for an exhausted run. Its negative LCP makes it lose every comparison.
_EXHAUSTED = (-1, b"")


def merge(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (LCP length, string) pairs. All strings must have the same length.

    Yields (run index, LCP length with the previous string in the merged order, string).
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    first_entries = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        num_leaves - len(runs)
    )
    heads = [string for _, string in first_entries]
    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run: int, lcp: int, stop_node: int) -> tuple[int, int]:
        """Replay the comparisons from a run's leaf to ``stop_node``; return the winner and LCP."""
        node = (num_leaves + run) >> 1
        while node > stop_node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = stored_lcp, lcp
            elif stored_lcp == lcp >= 0:
                stored_run = losers[node]
                stored_is_smaller, loser_lcps[node] = _compare(
                    heads[stored_run], heads[run], lcp
                )
                if stored_is_smaller:
                    run, losers[node] = stored_run, run
            node >>= 1
        return run, lcp

    for leaf, (lcp, _) in enumerate(first_entries):
        # The tree is built left to right, so a subtree's winner is stored at the first ancestor
        # reached from a left child.
        stop_node = num_leaves + leaf
        while stop_node & 1:
            stop_node >>= 1
        stop_node >>= 1
        losers[stop_node], loser_lcps[stop_node] = sift_up(leaf, lcp, stop_node)

    run, lcp = losers[0], loser_lcps[0]
    while lcp >= 0:
        yield run, lcp, heads[run]
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        run, lcp = sift_up(run, lcp, 0)


def _compare(first: bytes, second: bytes, known: int) -> tuple[bool, int]:
    """Return whether ``first < second`` and their LCP length, skipping ``known`` equal bytes."""
    left = int.from_bytes(first[known:])
    right = int.from_bytes(second[known:])
    return left < right, len(first) - ((left ^ right).bit_length() + 7) // 8
