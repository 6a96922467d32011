"""K-way merge using a loser (tournament) tree, with one comparison per tree level per item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted ``runs`` into one sorted stream. The merge is stable: earlier runs win ties.

    Each internal node stores the run that lost its comparison. When the winning run advances,
    only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_index: int) -> tuple:
        item = next(iterators[run_index], None)
        return item is None, item, run_index

    # Run i is leaf k + i, and node n is the parent of nodes 2n and 2n + 1.
    winners = [None] * k + [next_entry(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner
