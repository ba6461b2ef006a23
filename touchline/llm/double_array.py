"""A double-array trie (Aoe, 1989), built and traversed one level at a time.

Each node is a slot index. The child of slot ``s`` for symbol ``c`` is slot ``t = base[s] + c``,
provided that ``check[t] == s``. The root is slot 0.
"""

from collections.abc import Iterator

import numpy as np

FREE = -1


def levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per level, the indices of sequences that reach it and their flat-array positions."""
    active = np.arange(len(offsets) - 1)
    for level in range(np.diff(offsets).max(initial=0)):
        active = active[offsets[active] + level < offsets[active + 1]]
        yield active, offsets[active] + level


class DoubleArray:
    """A trie over sequences of densely encoded ``symbols``, delimited by ``offsets``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(len(symbols) + 1, np.int32)
        self.check = np.full(len(symbols) + 1, FREE, np.int32)
        self.check[0], self._cursor = 0, 1
        alphabet_size = symbols.max(initial=0) + 1
        nodes = np.zeros(len(offsets) - 1, np.int64)
        for active, positions in levels(offsets):
            edges, _ = np.unique(
                nodes[active] * alphabet_size + symbols[positions], return_counts=True
            )
            self._add(*np.divmod(edges, alphabet_size))
            nodes[active] = self.step(nodes[active], symbols[positions])

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or ``FREE`` if there is none."""
        slots = self.base[nodes] + symbols
        is_valid = (slots > 0) & (slots < len(self.check)) & (nodes != FREE)
        return np.where(is_valid & (self.check[slots * is_valid] == nodes), slots, FREE)

    def _add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Allocate slots for sorted edges.

        Siblings need free slots at matching offsets; a single child can use any free slot.
        """
        _, starts, counts = np.unique(parents, return_index=True, return_counts=True)
        for start, count in zip(
            starts[counts > 1].tolist(), counts[counts > 1].tolist()
        ):
            siblings = symbols[start : start + count]
            base = self._next_fit(siblings - siblings[0]) - siblings[0]
            self.base[parents[start]], self.check[base + siblings] = (
                base,
                parents[start],
            )
        singles = starts[counts == 1]
        free_slots = np.flatnonzero(self.check == FREE)[: len(singles)]
        self.base[parents[singles]], self.check[free_slots] = (
            free_slots - symbols[singles],
            parents[singles],
        )

    def _next_fit(self, offsets: np.ndarray) -> int:
        """Find the first slot at or after the cursor where all relative ``offsets`` are free."""
        span = 16
        while True:
            if self._cursor + span + offsets[-1] > len(self.check):
                padding = (0, len(self.check) + span + offsets[-1])
                self.base = np.pad(self.base, padding)
                self.check = np.pad(self.check, padding, constant_values=FREE)
            slots = np.arange(self._cursor, self._cursor + span)
            for start in range(0, len(offsets), 16):
                occupied = (
                    self.check[slots[:, None] + offsets[start : start + 16]] != FREE
                )
                slots = slots[~occupied.any(axis=1)]
                if not len(slots):
                    break
            else:
                self._cursor = int(slots[0])
                return self._cursor
            self._cursor, span = self._cursor + span, min(2 * span, 1024)
