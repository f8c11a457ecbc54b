"""Runs a tokenizer once for each different word of a task, instead of once for each word.

Texts are cut where a tokenizer never joins what stands on both sides, so that the tokens of a text are those of its
segments, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Segments that a task works out at a time.
AT_ONCE = 10_000
#: Bytes of text that are handled at a time.
TOGETHER = 1 << 20

#: Before a single blank between two words.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def words_with_blanks(text: str) -> list[str]:
    """The text cut before each blank that stands alone between two words; a word keeps the blank before it."""
    return _BEFORE_WORD.split(text)


def words_between_blanks(text: str) -> list[str]:
    """The text cut at blanks and line ends, which are left out."""
    return text.replace("\n", " ").split(" ")


class SegmentMemory:
    """What a function returns for segments, each worked out once and kept while there is room.

    ``start`` gives the function, from lists of segments to lists of values, anew whenever the memory starts afresh.
    """

    def __init__(self, start: Callable[[], Callable[[list[str]], list]], most: int):
        self.start, self.most, self.known, self.make = start, most, {}, start()

    def learn(self, texts: list[list[str]]) -> Callable[[str], object]:
        """A lookup that holds every segment of these texts."""
        new = {segment for text in texts for segment in text if segment not in self.known}
        if self.known and len(self.known) + len(new) > self.most:
            self.known, self.make = {}, self.start()
            new = set().union(*texts)
        if new:
            segments = list(new)
            for at in range(0, len(segments), AT_ONCE):
                part = segments[at:at + AT_ONCE]
                self.known.update(zip(part, self.make(part), strict=True))
        return self.known.__getitem__


def text_runs(batch: pa.RecordBatch, column: int, together: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``together`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    runs = (np.cumsum(sizes) - sizes) // together
    starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
