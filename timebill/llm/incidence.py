"""Sparse matrices in compressed rows, and their product row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Products of single entries that are held at a time.
EXPANDED = 1 << 22


@dataclass(frozen=True)
class Csr:
    """Row r holds the entries ``starts[r]`` to ``starts[r + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def add_up(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
        """A matrix of entries in any order. Entries in the same place are added up."""
        key = rows.astype(np.int64) * width + columns
        if len(key) and (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, values = key[order], values[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        values = np.add.reduceat(values, first) if len(first) else values
        key = key[first]
        return Csr(np.searchsorted(key, np.arange(height + 1) * width), key % width, values, width)

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> Csr:
        return Csr.add_up(self.columns, self.rows, self.values, self.width, self.height)

    def times(self, other: Csr) -> Csr:
        """Gustavson's product: a row is the sum of the other matrix's rows that its entries point to, each scaled by its entry."""
        sizes = np.diff(other.starts)[self.columns]
        before, rows = np.concatenate([[0], np.cumsum(sizes)]), self.rows
        # Runs of entries with bounded products; rows that a cut parts are added up again below.
        cuts = np.searchsorted(before, np.arange(0, before[-1], EXPANDED), side="left") if before[-1] else np.zeros(1, np.int64)
        parts = []
        for low, high in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
            if high > low:
                entry = np.repeat(np.arange(low, high), sizes[low:high])
                place = other.starts[self.columns[entry]] + np.arange(before[low], before[high]) - before[entry]
                parts.append(Csr.add_up(rows[entry], other.columns[place], self.values[entry] * other.values[place], self.height, other.width))
        if len(parts) == 1:
            return parts[0]
        joined = [np.concatenate([getattr(part, name) for part in parts] or [np.zeros(0, np.int64)]) for name in ("rows", "columns", "values")]
        return Csr.add_up(*joined, self.height, other.width)
