"""Byte-pair merging of many short words side by side."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NEVER = 1 << 30


class PairMerger:
    """Merge rules: for a pair of symbol ids, its rank (lowest first) and the id it becomes."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        table = sorted((left << 32 | right, rank, merged) for left, right, rank, merged in rules)
        self.pairs, ranks, ids = np.array(table or [(-1, NEVER, -1)], dtype=np.int64).T.copy()
        self.ranks, self.ids = ranks.astype(np.int32), ids.astype(np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (``NEVER`` without a rule) and merged id of each pair of symbols."""
        pairs = (left.astype(np.int64) << 32) | right.astype(np.int64)
        at = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        found = (self.pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], np.int32(NEVER)), self.ids[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Final ids of each row of symbols, as little-endian unsigned 32-bit integers.

        Rows are padded with -1 after their length.  Each row of the agenda holds
        the ranks of one word's adjacent pairs.  A round merges the best pair of
        every row, the leftmost of equals, until no row has one.
        """
        width = symbols.shape[1]
        columns, lengths = np.arange(width), lengths.copy()
        agenda, merged = self.look_up(symbols[:, :-1], symbols[:, 1:])
        active = np.flatnonzero(agenda.min(axis=1, initial=NEVER) < NEVER)
        while len(active):
            left = agenda[active].argmin(axis=1)
            rows = np.arange(len(active))
            kept = np.minimum(columns + (columns > left[:, None]), width - 1)
            now = np.take_along_axis(symbols[active], kept, axis=1)
            now[rows, left] = merged[active, left]
            now[:, -1] = -1
            # A pair keeps its rank unless one of its sides was merged.
            pair = kept[:, :-1].clip(max=width - 2)
            ranks, joined = np.take_along_axis(agenda[active], pair, axis=1), np.take_along_axis(merged[active], pair, axis=1)
            ranks[:, -1] = NEVER
            for at in (left - 1, left):
                near = np.flatnonzero((at >= 0) & (at < width - 1))
                ranks[near, at[near]], joined[near, at[near]] = self.look_up(now[near, at[near]], now[near, at[near] + 1])
            symbols[active], agenda[active], merged[active] = now, ranks, joined
            lengths[active] -= 1
            active = active[ranks.min(axis=1) < NEVER]
        flat = symbols[columns < lengths[:, None]].astype("<u4").tobytes()
        ends = 4 * np.cumsum(lengths)
        return [flat[a:b] for a, b in zip((ends - 4 * lengths).tolist(), ends.tolist())]
