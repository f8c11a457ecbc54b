"""Near-duplicate texts by SimHash, compared on vertical bit planes.

1. Every text gets a 64-bit fingerprint: the majority, bit by bit, of its shingles' hashes.
2. Equal fingerprints collapse into one representative, so any number of copies costs one row.
3. Two fingerprints within the radius agree on all but ``radius`` of ``BLOCKS`` bit blocks, so they meet in at
   least one bucket of fingerprints that share the other blocks.
4. In a bucket, bit planes hold one bit of many fingerprints in one machine word. Carry-save counters add up the
   differing bits of 64 pairs at a time, and words whose pairs all exceed the radius are given up early.
5. Connected components over the links found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.components import connected_components, spanning_links
from timebill.llm.texts import LONG, map_texts
from timebill.session import Stash

BITS, BLOCKS = 64, 6
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SLICE = 1 << 16
#: A bucket of more fingerprints is compared part by part.
PART_ROWS = 1 << 14


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if it is set in over half of the shingle hashes (XXH64, seed 42); no words: zero.

    Words are runs without blank, tab or line-end characters, A-Z in lower case. Repeated shingles count again.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends, ones = ends[size - 1:].tolist(), np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SLICE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + SLICE], ends[at:at + SLICE],
                                                                     strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keys: list[str], shingle: int) -> DataFrame:
    """The keys and the fingerprint (bigint, the 64 bits as they are) of every whole text."""
    def make():
        def of(text: str | None) -> tuple[int]:
            value = fingerprint(text, shingle)
            return (value - (1 << 64) if value >> 63 else value,)
        return of

    return map_texts(docs, keys, "text", make, {"fingerprint": LONG})


def block_masks(blocks: int = BLOCKS) -> list[int]:
    """Masks of the bit blocks that fingerprints are dealt into, as even as can be."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]


def bucket_masks(radius: int) -> list[int]:
    """One mask for each choice of blocks that two fingerprints within the radius may share."""
    return [sum(chosen) for chosen in combinations(block_masks(), BLOCKS - radius)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every value, 64 values to a word, and one spare word."""
    words = len(values) // 64 + 2
    padded = np.zeros(words * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(values: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values in the same group that differ in at most ``radius`` bits.

    ``groups`` is sorted. Step d compares every value with the one d places later, for all groups at once.
    """
    planes, size = bit_planes(values), len(values)
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius  # so that the counters run over just when the radius is exceeded
    largest = int(np.bincount(groups).max()) if size else 0
    for step in range(1, largest):
        same = np.zeros(planes.shape[1] * 64, np.uint8)
        same[:size - step] = groups[step:] == groups[:-step]
        over = ~np.packbits(same, bitorder="little").view(np.uint64)
        alive = np.flatnonzero(over != ALL)
        over = over[alive]
        count = [np.full(len(alive), ALL if start >> k & 1 else 0, np.uint64) for k in range(counters)]
        word, bit = alive + step // 64, np.uint64(step % 64)
        for b in range(BITS):
            later = planes[b, word] >> bit
            if bit:
                later |= planes[b, np.minimum(word + 1, planes.shape[1] - 1)] << (np.uint64(64) - bit)
            carry = planes[b, alive] ^ later
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if b % 8 == 7 and (over == ALL).any():
                left = over != ALL
                alive, word, over, count = alive[left], word[left], over[left], [c[left] for c in count]
                if not len(alive):
                    break
        if len(alive):
            near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(-1, 64)
            row, lane = np.nonzero(near)
            first = alive[row] * 64 + lane
            yield first, first + step


def bucket_links(representatives: DataFrame, radius: int, stash: Stash, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) between representatives (columns fingerprint, rep) within the radius.

    A bucket shares ``BLOCKS - radius`` of the blocks, so it holds at most 2**(its free bits) distinct fingerprints,
    however many texts there are. A bucket of more than ``part_rows`` is cut into parts, and every two of its parts
    meet in a row of their own, so that many tasks share its comparisons. Only links that span what is joined are
    given, not all pairs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in bucket_masks(radius)]
    buckets = stash(representatives.select("fingerprint", "rep", F.posexplode(F.array(*map(F.lit, masks)))).groupBy(
        "pos", F.col("fingerprint").bitwiseAND(F.col("col")).alias("shared")).agg(
        F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("rep").alias("reps")).where(
        F.size("reps") > 1).select("fingerprints", "reps"), "buckets")

    def part(column: str, number: str) -> Column:
        return F.slice(column, F.col(number) * part_rows + 1, part_rows)

    parts = F.ceil(F.size("reps") / part_rows).cast("int")
    large = buckets.where(F.size("reps") > part_rows).select("*", F.explode(F.sequence(F.lit(1), parts - 1)).alias("high")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("low"))
    spread = representatives.sparkSession.sparkContext.defaultParallelism * 4
    met = large.select(*(F.concat(part(column, "low"), part(column, "high")).alias(column) for column in ("fingerprints", "reps")))
    buckets = buckets.where(F.size("reps") <= part_rows).union(met.repartition(spread))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, reps = batch.column(0), batch.column(1).flatten().to_numpy()
            values = lists.flatten().to_numpy().view(np.uint64)
            groups = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            for first, second in close_pairs(values, groups, radius):
                a, b = reps[first], reps[second]
                kept = spanning_links(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(a[kept]), pa.array(b[kept])], ["a", "b"])

    return buckets.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, stash: Stash, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents link if their fingerprints differ in at most ``radius`` bits; component_id is the smallest doc_id
    that can be reached over links, the document itself included. Null, empty and blank texts have the
    fingerprint zero and link like any other. A row with a null doc_id belongs to the component of its
    fingerprint; component_id is null if nothing there has an id. Repeated rows are repeated in the result.
    """
    return _grouped(docs, ["doc_id"], stash, shingle, radius)


def _grouped(docs: DataFrame, keys: list[str], stash: Stash, shingle: int, radius: int) -> DataFrame:
    """The keys, doc_id among them, with fingerprint and component_id."""
    known = stash(fingerprints(docs, keys, shingle), "fingerprints")
    reps = stash(known.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "representatives")
    linked = connected_components(bucket_links(reps.where("rep is not null"), radius, stash), stash)
    named = reps.join(linked, F.col("rep") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return known.join(named, "fingerprint").select(*keys, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, stash: Stash, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without their near copies: of each component the one with the smallest doc_id stays.

    Rows are told apart by doc_id and text, so a text without copies stays even if it shares its id with a copy.
    Repeated rows are one document and stay or go together. Rows with a null doc_id stay.
    """
    def text_key(rows: DataFrame) -> Column:
        return F.xxhash64(rows["text"].cast("string"))

    keyed = docs.select("doc_id", text_key(docs).alias("text_key"), "text")
    found = _grouped(keyed, ["doc_id", "text_key"], stash, shingle, radius)
    gone = stash(found.where("doc_id <> component_id").select("doc_id", "text_key").distinct(), "near-copies")
    same = (docs["doc_id"] == gone["doc_id"]) & (text_key(docs) == gone["text_key"])
    return docs.join(gone, same, "left_anti")
