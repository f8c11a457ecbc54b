"""Hashed n-grams of whole texts, in numpy.

A text is read as UTF-8 bytes or as characters. Every window of each asked length is hashed to a
slot of a table with 2**bits entries. Texts of any length are read in slices, so
memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE = 1 << 20
_BASE = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)

#: Bytes that stay in word text: digits, lower-case letters and all non-ASCII; the rest turns into blanks.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() and not chr(b).isupper() else 32 for b in range(256))

WORD_POINTS = np.frombuffer(WORD_BYTES[:128], np.uint8).astype(np.uint32)


def word_bytes(text: str) -> bytes:
    """The text in lower case with every ASCII separator as a blank, one more at each end."""
    return b" " + text.lower().encode("utf-8", "replace").translate(WORD_BYTES) + b" "


def word_characters(text: str) -> np.ndarray:
    """The code points of the text in lower case, with every ASCII separator as a blank and one more at each end."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, WORD_POINTS[np.minimum(points, 127)], points)


def gram_slots(data: bytes | np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Slots of all windows of the given lengths, slice by slice; a window counts once for each place."""
    units = data if isinstance(data, np.ndarray) else np.frombuffer(data, np.uint8)
    most, shift = max(sizes), np.uint32(32 - bits)
    for start in range(0, max(len(units), 1), SLICE):
        part = units[start:start + SLICE + most - 1]
        hashed = np.zeros(len(part), np.uint32)
        for size in range(1, most + 1):
            # A slice ends with the units that its last windows share with the next slice.
            n = min(len(part) - size + 1, SLICE)
            if n <= 0:
                break
            hashed = hashed[:len(part) - size + 1] * _BASE + part[size - 1:] + np.uint32(1)
            if size in sizes:
                mixed = hashed[:n] ^ (hashed[:n] >> np.uint32(15))
                yield ((mixed * _MIX) >> shift).astype(np.int32)


class DistinctSlots:
    """The distinct slots of a text; keeps one scratch table between calls."""

    def __init__(self, sizes: tuple[int, ...], bits: int):
        self.sizes, self.bits = sizes, bits
        self.last = np.zeros(1 << bits, np.int32)

    def _once(self, slots: np.ndarray) -> np.ndarray:
        place = np.arange(len(slots), dtype=np.int32)
        self.last[slots] = place
        return slots[self.last[slots] == place]

    def __call__(self, data: bytes | np.ndarray) -> np.ndarray:
        parts = [self._once(s) for s in gram_slots(data, self.sizes, self.bits)]
        return self._once(np.concatenate(parts)) if parts else np.zeros(0, np.int32)
