"""Packs tokenised documents into sequences of a fixed length, with as little room left over as can be.

A grouping genetic algorithm packs blocks of documents. A child takes over whole well-filled sequences of one parent;
sequences of the other parent that hold any of the same documents are broken up, and what they held besides goes to the
fullest sequence that still takes it. Every block is packed by several islands, each a population of its own, and after
every epoch the best packing of an island moves to the next one. An island rests once its packing cannot be shorter.

Blocks hold a bounded number of documents and are packed side by side. The emptiest sequences of every block are broken
up again and packed together in fewer blocks, until one block is left. So the room lost at the edges of blocks is won
back, whatever their number.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.word_segments import SegmentMemory, text_runs, words_between_blanks
from timebill.session import Stash

CAPACITY = 2048
END_ID = 0
#: Pieces of a block, islands that pack it, packings of an island, and turns of its life.
BLOCK_PIECES, ISLANDS, POPULATION, EPOCHS, GENERATIONS = 4096, 3, 4, 2, 6
#: Words whose ids a task remembers, about 200 bytes each.
REMEMBERED = 800_000
#: One of so many sequences of a block, the emptiest, is packed again with those of other blocks.
AGAIN = 16


# ---------------------------------------------------------------- documents to pieces

def word_encoder(tokenizer_file: str):
    """Function from lists of words to the bytes of their ids, little-endian and 32 bits each."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> list[bytes]:
        ids = [array("I", found.ids) for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        if sys.byteorder == "big":
            for numbers in ids:
                numbers.byteswap()
        return [numbers.tobytes() for numbers in ids]

    return encode


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length, tokens and ids_crc32 of every document, cut into pieces of at most ``capacity``.

    A document is the ids of its text and ``end_id`` after them; a null text counts as an empty one. The tokenizer must
    drop white space. ``tokens`` holds the ids as little-endian numbers of 32 bits.
    """
    picked = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    width, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        memory = SegmentMemory(lambda: encode, REMEMBERED)
        for batch in batches:
            for part in text_runs(batch, 1):
                texts = [words_between_blanks(text) for text in part.column(1).to_pylist()]
                ids_of = memory.learn(texts)
                row, piece, tokens = [], [], []
                for i, words in enumerate(texts):
                    ids = b"".join(map(ids_of, words)) + end
                    cut = [ids[at:at + width] for at in range(0, len(ids), width)]
                    row += [i] * len(cut)
                    piece += range(len(cut))
                    tokens += cut
                place = np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(place), pa.array(place.astype(np.int64) * capacity),
                     pa.array([len(x) // 4 for x in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                     pa.array([zlib.crc32(x) for x in tokens], pa.int64())],
                    ["doc_id", "piece", "start", "length", "tokens", "ids_crc32"])

    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, "
                                  "length bigint, tokens binary, ids_crc32 bigint")


# ---------------------------------------------------------------- the packing of one block

class OpenSequences:
    """Sequences by the room left in them; finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int, rooms: list[int]):
        self.capacity, self.rooms = capacity, rooms
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit r is set if a sequence has room for r more tokens
        for sequence, room in enumerate(rooms):
            self.with_room[room].append(sequence)
            self.open |= 1 << room

    def place(self, length: int) -> int:
        """Put a piece into the fullest sequence with room for it, or into a new one; returns the sequence."""
        fitting = self.open >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.with_room[room].pop()
            if not self.with_room[room]:
                self.open ^= 1 << room
        else:
            room, sequence = self.capacity, len(self.rooms)
            self.rooms.append(room)
        left = room - length
        self.rooms[sequence] = left
        self.with_room[left].append(sequence)
        self.open |= 1 << left
        return sequence


def fills(lengths: np.ndarray, packing: np.ndarray) -> np.ndarray:
    """Tokens in each sequence of a packing, which gives every piece the number of its sequence."""
    return np.bincount(packing, lengths).astype(np.int64)


def fitness(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> float:
    """Mean square of how full the sequences are: fewer sequences are better, and unevenly filled ones too."""
    return float(np.mean((fills(lengths, packing) / capacity) ** 2))


def best_fit(lengths: np.ndarray, order: np.ndarray, capacity: int, packing: np.ndarray | None = None) -> np.ndarray:
    """Place the pieces in the given order, beside those that ``packing`` has placed; -1 marks the others."""
    if packing is None:
        packing = np.full(len(lengths), -1, np.int32)
    placed = packing >= 0
    names, renamed = np.unique(packing[placed], return_inverse=True)
    full = packing.copy()
    full[placed] = renamed
    rooms = capacity - np.bincount(renamed, lengths[placed], len(names)).astype(np.int64)
    sequences = OpenSequences(capacity, rooms.tolist())
    full[order] = [sequences.place(length) for length in lengths[order].tolist()]
    return full


def exchange(lengths: np.ndarray, packing: np.ndarray, capacity: int) -> np.ndarray:
    """Fill up sequences: a displaced piece takes the place of a shorter one that leaves it room, and displaces that."""
    rooms = capacity - np.bincount(np.maximum(packing, 0), np.where(packing < 0, 0, lengths)).astype(np.int64)
    room = np.where(packing < 0, 0, rooms[packing])  # in the sequence of each piece that has one
    waiting = np.flatnonzero(packing < 0)
    waiting = waiting[np.argsort(lengths[waiting], kind="stable")].tolist()
    for _ in range(2 * len(waiting)):
        if not waiting:
            break
        piece = waiting.pop()
        gain = lengths[piece] - lengths
        gain = np.where(gain <= room, gain, 0)
        shorter = int(gain.argmax())
        if gain[shorter] > 0:
            sequence = packing[shorter]
            packing[piece], packing[shorter] = sequence, -1
            room[packing == sequence] = room[shorter] - gain[shorter]
            room[shorter] = 0
            waiting.append(shorter)
    return packing


def cross(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """A child of two packings: well-filled sequences of ``other``, whole, and what fits of ``one``."""
    filled = fills(lengths, other)
    well = (filled >= np.median(filled)) & (random.random(len(filled)) < 0.5)
    taken = well[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[taken]] = True
    # The emptiest sequence is broken up too, as a change of its own.
    broken[fills(lengths, one).argmin()] = True
    child = exchange(lengths, np.where(taken, other + len(broken), np.where(broken[one], -1, one)), capacity)
    displaced = np.flatnonzero(child < 0)
    return best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], capacity, child)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, generations: int,
           random: np.random.Generator) -> list[np.ndarray]:
    """The population after some generations, best packing first. It rests once the best cannot be shorter."""
    least = -(-int(lengths.sum()) // capacity)
    while len(population) < POPULATION:
        # The longest first; all but the first packing start from a somewhat shaken order.
        shaken = lengths * (1 + (0.2 * random.random(len(lengths)) if population else 0))
        population.append(best_fit(lengths, np.argsort(-shaken, kind="stable"), capacity))
        if population[-1].max() + 1 == least:
            break
    ranked = sorted(((fitness(lengths, x, capacity), i, x) for i, x in enumerate(population)), key=lambda x: (-x[0], x[1]))
    for turn in range(generations if len(ranked) > 1 else 0):
        if ranked[0][2].max() + 1 == least:
            break
        one, other = random.choice(len(ranked), 2, replace=False)
        child = cross(lengths, ranked[one][2], ranked[other][2], capacity, random)
        ranked[-1] = (fitness(lengths, child, capacity), len(population) + turn, child)
        ranked.sort(key=lambda x: (-x[0], x[1]))
    return [packing for _, _, packing in ranked]


# ---------------------------------------------------------------- all blocks

def _live(capacity: int, seed: int):
    """One epoch of every island: (block, island, lengths, population) to the same with the best packing set apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                population = [np.frombuffer(x, np.int32) for x in row["population"]]
                random = np.random.default_rng([seed, row["epoch"], row["island"], row["block"] & 0xFFFFFFFF])
                found = [x.astype(np.int32).tobytes() for x in evolve(lengths, population, capacity, GENERATIONS, random)]
                best = np.frombuffer(found[0], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()), pa.array([row["lengths"]], pa.list_(pa.int64())),
                     pa.array([found], pa.list_(pa.binary())), pa.array([found[0]], pa.binary()),
                     pa.array([fitness(lengths, best, capacity)], pa.float64())],
                    ["block", "island", "lengths", "population", "best", "fitness"])

    return run


_ISLAND = "block bigint, island int, lengths array<bigint>, population array<binary>, best binary, fitness double"


def _pack_blocks(blocks: DataFrame, capacity: int, seed: int, stash: Stash) -> DataFrame:
    """(block, best) of every block after all epochs on its islands."""
    none = F.array().cast("array<binary>")
    islands = blocks.select("block", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), none.alias("population"))
    for epoch in range(EPOCHS):
        lived = islands.select("block", "island", "lengths", "population", F.lit(epoch).alias("epoch"))
        islands = stash(lived.repartition("block", "island").mapInArrow(_live(capacity, seed), _ISLAND), f"islands-{epoch}")
        if epoch < EPOCHS - 1:
            # The best packing of an island moves on and takes the place of the next island's worst.
            elite = islands.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best").alias("elite"))
            stay = F.slice("population", 1, F.greatest(F.lit(1), F.size("population") - 1))
            islands = islands.join(elite, ["block", "island"]).withColumn("population", F.array_distinct(F.concat(stay, F.array("elite"))))
    top = F.max_by("best", F.struct("fitness", "island"))
    return islands.groupBy("block").agg(top.alias("best"))


def pack_pieces(pieces: DataFrame, stash: Stash, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES, seed: int = 0) -> DataFrame:
    """key, sequence_id and offset of every piece, from its unique ``key`` and its ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0. A piece of full length is a sequence of its
    own. Sequence ids are unique but have gaps.
    """
    placed = [pieces.where(F.col("length") == capacity).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    rest, level = pieces.where(F.col("length") < capacity).select("key", "length"), 0
    count = rest.count()
    while count:
        number = -(-count // block_pieces)
        blocks = stash(rest.groupBy(F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(number)).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("length", "key"))).alias("held")).select(
            "block", F.col("held.key").alias("keys"), F.col("held.length").alias("lengths")), f"blocks-{level}")
        packed = blocks.join(_pack_blocks(blocks.select("block", "lengths"), capacity, seed, stash), "block")
        found = stash(packed.mapInArrow(_sequences(capacity, level, number == 1), "key bigint, length bigint, sequence_id bigint, offset bigint"), f"sequences-{level}")
        placed.append(found.where("sequence_id is not null").select("key", "sequence_id", "offset"))
        rest, level = found.where("sequence_id is null").select("key", "length"), level + 1
        count = rest.count()
    result = placed[0]
    for more in placed[1:]:
        result = result.union(more)
    return result


def _sequences(capacity: int, level: int, last: bool):
    """Places of the pieces of packed blocks. Unless it is the last block, the emptiest sequences are left without one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, packing = np.array(row["lengths"], np.int64), np.frombuffer(row["best"], np.int32)
                filled = fills(lengths, packing)
                again = np.zeros(len(filled), bool)
                if not last:
                    emptiest = np.argsort(filled, kind="stable")[:-(-len(filled) // AGAIN)]
                    again[emptiest[filled[emptiest] < capacity]] = True
                order = np.argsort(packing, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                offset = np.empty_like(lengths)
                offset[order] = before - (np.cumsum(filled) - filled)[packing[order]]
                # Blocks hold at most some thousand sequences; the number of the level keeps the ids of levels apart.
                names = (level << 56) + (row["block"] << 24) + packing.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(lengths), pa.array(names, mask=again[packing]), pa.array(offset)],
                    ["key", "length", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, stash: Stash, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its tokens and its place: sequence_id and offset.

    Columns: doc_id, piece, start, length, tokens, ids_crc32, sequence_id, offset. Repeated rows are packed as often as
    they occur, whatever their ids. An empty table gives no rows.
    """
    pieces = stash(document_pieces(docs, tokenizer_file, capacity).withColumn("key", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack_pieces(pieces.select("key", "length"), stash, capacity), "key").drop("key")
