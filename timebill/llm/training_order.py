"""Token sequences in training order, in binary shards of fixed stride.

The token ids of each document are cut into sequences of one length. A keyed Feistel permutation gives every sequence
its global slot, so the order is random, the same for equal keys, and needs no sort of random numbers. Shards hold
equal numbers of neighbouring slots. The sequence of any slot lies at a place that arithmetic gives, so a reader can
stop and resume anywhere.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timebill.llm.word_segments import text_runs
from timebill.session import Stash

ROUNDS = 6
#: Neighbouring shards that one task writes.
SHARDS_TOGETHER = 16


def feistel_slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 .. total - 1, applied to ``index``.

    The network permutes the next power of four. Numbers that land beyond ``total`` go through it again until they
    fall inside (cycle-walking), which keeps the map one to one.
    """
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for turn in keys:
            mixed = (right ^ turn) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    slots = permute(index.astype(np.uint64))
    while (outside := slots >= np.uint64(total)).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


def training_shards(docs: DataFrame, stash: Stash, end: int, fill: int, token_bytes: int = 2, key: int = 0,
                    length: int = 1024, per_shard: int = 1024,
                    encoder: Callable[[], Callable[[str], Sequence[int]]] | None = None) -> DataFrame:
    """One row per shard of the token ids in ``docs`` (doc_id and ids): shard, first_slot, n_sequences, doc_ids, pieces and data.

    With an ``encoder``, ``docs`` has doc_id and text instead. Each task calls it once for the function that gives a
    text's ids, so that ids are written as they are made. A null text counts as null ids.

    ``data`` holds n_sequences * length ids as unsigned little-endian numbers of ``token_bytes`` (2 or 4), the sequence
    of slot s from id (s - first_slot) * length on. The id ``end`` follows each document and ``fill`` fills up its last
    sequence. ``doc_ids`` and ``pieces`` tell which piece of which document each sequence is. Null ids have no sequence,
    an empty list has one with the end mark alone. Repeated rows have sequences of their own.

    Sequences are numbered while the ids are written: each task counts its own, and the counts of the tasks before it
    are added afterwards. So the ids are shuffled once, to their shards.
    """
    kind = np.dtype(f"<u{token_bytes}")
    source = "text" if encoder else "ids"

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encode = encoder() if encoder else None
        for batch in batches:
            tokens, firsts = [], []
            for row in batch.column(1):
                ids = np.frombuffer(array("q", encode(row.as_py())), np.int64) if encode else row.values.to_numpy()
                if len(ids) and not 0 <= ids.min() <= ids.max() <= np.iinfo(kind).max:
                    raise ValueError(f"token ids from {ids.min()} to {ids.max()} do not fit in {token_bytes} bytes")
                tokens.append(ids.astype(kind).tobytes())
                firsts.append(before)
                before += len(ids) // length + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array([part] * len(tokens), pa.int64()), pa.array(firsts, pa.int64())],
                ["doc_id", "tokens", "part", "inside"])

    # Written once, so that the numbers stay with their rows even if an executor is lost.
    known = stash(docs.where(F.col(source).isNotNull()).select("doc_id", source).mapInArrow(
        narrow, "doc_id bigint, tokens binary, part bigint, inside bigint"), "token-ids")
    held = known.groupBy("part").agg(F.max(F.col("inside") + F.floor(F.octet_length("tokens") / (token_bytes * length)) + 1).alias("held"))
    total = held.agg(F.sum("held")).first()[0] or 0
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so the broadcast side stays small at any size of the input.
    offsets = held.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    placed = known.join(F.broadcast(offsets), "part").select("doc_id", "tokens", (F.col("inside") + F.col("offset")).alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = length * token_bytes
        for batch in batches:
            for part in text_runs(batch, 1):
                sizes = pc.binary_length(part.column(1)).to_numpy().astype(np.int64) // token_bytes
                counts = sizes // length + 1
                starts, total_here = np.cumsum(counts) - counts, int(counts.sum())
                piece = np.arange(total_here) - np.repeat(starts, counts)
                slots = feistel_slots(np.repeat(part.column(2).to_numpy(), counts) + piece, total, key)
                padded = np.full(total_here * length, fill, kind)
                for tokens, start, size in zip(part.column(1), (starts * length).tolist(), sizes.tolist(), strict=True):
                    padded[start:start + size] = np.frombuffer(tokens.as_buffer(), kind)
                padded[starts * length + sizes] = end
                ends = pa.py_buffer(np.arange(0, (total_here + 1) * stride, stride, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots // per_shard), pa.array(slots), part.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                     pa.array(piece.astype(np.int32)), pa.Array.from_buffers(pa.binary(), total_here, [None, ends, pa.py_buffer(padded)])],
                    ["shard", "slot", "doc_id", "piece", "tokens"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by slot, and all rows of a shard are in one partition."""
        rows: dict[int, tuple] = {}
        shard = None

        def packed() -> pa.RecordBatch:
            docs_, pieces, tokens = zip(*rows.values(), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([shard * per_shard]), pa.array([len(rows)], pa.int32()),
                 pa.array([docs_], pa.list_(pa.int64())), pa.array([pieces], pa.list_(pa.int32())),
                 pa.array([b"".join(tokens)], pa.binary())],
                ["shard", "first_slot", "n_sequences", "doc_ids", "pieces", "data"])

        for batch in batches:
            for at, slot, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and at != shard:
                    yield packed()
                    rows = {}
                shard = at
                rows[slot] = tuple(row)
        if rows:
            yield packed()

    sequences = placed.mapInArrow(cut, "shard bigint, slot bigint, doc_id bigint, piece int, tokens binary")
    # Slots are dense, so the ranges are known without sampling the data, and all but the last are equally large.
    ranges = max(1, -(-total // (per_shard * SHARDS_TOGETHER)))
    return sequences.repartitionById(ranges, (F.col("shard") / SHARDS_TOGETHER).cast("int")).sortWithinPartitions("slot").mapInArrow(
        pack, "shard bigint, first_slot bigint, n_sequences int, doc_ids array<bigint>, pieces array<int>, data binary")


def read_sequences(spark: SparkSession, path: str, first: int, count: int, length: int = 1024,
                   per_shard: int = 1024, token_bytes: int = 2) -> DataFrame:
    """(slot, tokens) of ``count`` slots from ``first`` on, read from shards written as Parquet to ``path``.

    Only the shards that hold these slots are read.
    """
    held = spark.read.parquet(path).where(F.col("shard").between(first // per_shard, (first + count - 1) // per_shard))
    slots = held.select("first_slot", "data", F.posexplode(F.sequence(F.lit(0), F.col("n_sequences") - 1)).alias("pos", "place"))
    return slots.select((F.col("first_slot") + F.col("place")).alias("slot"),
                        F.substring("data", F.col("place") * length * token_bytes + 1, F.lit(length * token_bytes)).alias("tokens")).where(
        F.col("slot").between(first, first + count - 1))
