"""Finds test passages in training texts, and removes them or the documents that hold them.

Test texts are cut into windows of ``WINDOW`` words. The hashes of the windows are broadcast in blocks of bounded
size, and every window of a training text is looked up in them. A hit counts only if its bytes equal the test
window's. All of it works on normalised bytes: A-Z in lower case, words of digits, letters a-z and non-ASCII
characters, one blank between words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.texts import INTS, LONG, STRING, keep_texts, map_texts
from timebill.session import Stash

WINDOW = 10
#: Windows broadcast at once: about 100 bytes each, so a block stays near 50 MB.
BLOCK_WINDOWS = 500_000
#: Texts are scanned in slices of so many words.
SLICE_WORDS = 1 << 18

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORDS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in _LOWER)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word, made of its bytes, its length and nothing else."""
    joined = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(joined)) - np.repeat(starts, lengths)
    # Each place in a word has a multiplier of its own, so that anagrams differ.
    mixed = (joined.astype(np.uint64) + np.uint64(1)) * ((place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _FACTOR)
    mixed ^= mixed >> np.uint64(29)
    codes = np.add.reduceat(mixed * _FACTOR, starts)
    return codes ^ (codes >> np.uint64(32))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words."""
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + codes[i:len(codes) - size + 1 + i]
    return total


@dataclass
class TestWindows:
    """A block of test windows: by length in words, sorted codes; by code, the windows' bytes and their items."""

    codes: dict[int, np.ndarray]
    items: dict[bytes, list[str]]

    @staticmethod
    def of(windows: list[tuple[str | None, bytes]]) -> TestWindows:
        items: dict[bytes, list[str]] = {}
        for item, window in windows:
            items.setdefault(window, [])
            if item is not None:
                items[window].append(item)
        by_size: dict[int, list[np.uint64]] = {}
        for window in items:
            words = window.split(b" ")
            by_size.setdefault(len(words), []).append(window_codes(word_codes(words), len(words))[0])
        return TestWindows({n: np.unique(np.array(found, np.uint64)) for n, found in by_size.items()}, items)

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, word after the last, item ids) of every test window in the text."""
        for at in range(0, len(words), SLICE_WORDS):
            part = words[at:at + SLICE_WORDS + WINDOW - 1]
            codes = word_codes(part)
            for size, known in self.codes.items():
                if len(part) < size:
                    continue
                found = window_codes(codes, size)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                for i in np.flatnonzero(known[place] == found).tolist():
                    items = self.items.get(b" ".join(part[i:i + size]))
                    if items is not None:
                        yield at + i, at + i + size, items


def test_windows(benchmark: DataFrame) -> DataFrame:
    """item_id and window of every run of ten words; an item of fewer words is one window, one of none has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                found = {b" ".join(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} - {b""}
                items += [item] * len(found)
                windows += sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.binary())],
                                             ["item_id", "window"])

    return benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "item_id string, window binary")


def window_blocks(benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> list[DataFrame]:
    """The test windows in parts of about ``block_windows`` rows, by a hash of the window."""
    windows = test_windows(benchmark)
    blocks = -(-windows.count() // block_windows)
    return [windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i) for i in range(max(blocks, 1))]


def _load(block: DataFrame) -> TestWindows:
    rows = block.toArrow()
    return TestWindows.of(list(zip(rows["item_id"].to_pylist(), rows["window"].to_pylist(), strict=True)))


def _reader(tests: TestWindows) -> Callable[[], Callable[[str | None], tuple]]:
    def make():
        def read(text: str | None) -> tuple:
            words, starts, ends, items = words_of(text), [], [], set()
            for start, end, found in tests.hits(words):
                if ends and starts[-1] <= start <= ends[-1]:
                    ends[-1] = max(ends[-1], end)
                else:
                    starts.append(start)
                    ends.append(end)
                items.update(found)
            return len(words), starts, ends, sorted(items)
        return read
    return make


def find_test_passages(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """doc_id, n_words, n_hit, items and contaminated of every whole text.

    n_hit counts the words that lie in any occurrence of a test window, items lists the ids of the items with such
    windows, sorted as strings. A null text has no words. An item with a null id marks words but is not listed.
    Test tables of more than ``block_windows`` windows take one pass over the texts for each block.
    """
    fields = {"n_words": LONG, "starts": INTS, "ends": INTS, "items": ("array<string>", pa.list_(pa.string()))}
    blocks = window_blocks(benchmark, block_windows)
    if len(blocks) == 1:
        found = map_texts(docs, ["doc_id"], "text", _reader(_load(blocks[0])), fields)
    else:
        # Rows go by a stored number, since ids may repeat or be null. One block is loaded at a time.
        stash = Stash(docs.sparkSession, "test-passages")
        numbered = stash(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "texts")
        passes = [stash(map_texts(numbered, ["row", "doc_id"], "text", _reader(_load(block)), fields), "pass") for block in blocks]
        found = passes[0]
        for more in passes[1:]:
            found = found.union(more)
        found = found.groupBy("row").agg(
            F.any_value("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("starts")).alias("starts"),
            F.flatten(F.collect_list("ends")).alias("ends"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    spans = F.array_sort(F.arrays_zip("starts", "ends"))
    # Walk the sorted spans and add what each has beyond the furthest end so far.
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda sofar, span: F.struct(
            (sofar["n"] + F.greatest(F.lit(0), span["ends"] - F.greatest(span["starts"], sofar["end"]))).alias("n"),
            F.greatest(sofar["end"], span["ends"]).alias("end")))
    return found.select("doc_id", "n_words", covered["n"].alias("n_hit"), "items").withColumn(
        "contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents without any test window, with all their columns. Null and empty texts stay."""
    blocks = window_blocks(benchmark, block_windows)
    stash = Stash(docs.sparkSession, "clean-texts")
    for i, block in enumerate(blocks, 1):
        tests = _load(block)

        def make(tests: TestWindows = tests):
            return lambda text: next(tests.hits(words_of(text)), None) is None

        docs = keep_texts(docs, "text", make)
        if i < len(blocks):  # so that one block is held at a time
            docs = stash(docs, "pass")
    return docs


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given spans and what stands between those words.

    Non-word characters before and after a span stay, so clean text keeps its bytes.
    """
    data = text.encode("utf-8", "replace")
    marks = np.frombuffer(b" " + data.translate(_WORDS) + b" ", np.uint8) != 32
    starts, ends = np.flatnonzero(~marks[:-1] & marks[1:]), np.flatnonzero(marks[:-1] & ~marks[1:])
    kept, at = [], 0
    for first, after in sorted(spans):
        begin, end = int(starts[first]), int(ends[after - 1])
        if end > at:
            kept.append(data[at:max(at, begin)])
            at = end
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def remove_passages(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """doc_id and text with every occurrence of a test window cut out; a null text stays null."""
    blocks = window_blocks(benchmark, block_windows)
    stash = Stash(docs.sparkSession, "cut-texts")
    for i, block in enumerate(blocks, 1):
        tests = _load(block)

        def make(tests: TestWindows = tests):
            def clean(text: str | None) -> tuple[str | None]:
                return (text and cut_passages(text, [hit[:2] for hit in tests.hits(words_of(text))]),)
            return clean

        docs = map_texts(docs, ["doc_id"], "text", make, {"clean_text": STRING}).withColumnRenamed("clean_text", "text")
        if i < len(blocks):
            docs = stash(docs, "pass")
    return docs
