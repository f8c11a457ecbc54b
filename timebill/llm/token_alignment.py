"""Aligns the tokens of two tokenizers on the same texts, and counts over the corpus which tokens belong together.

Both tokenizers cut the same bytes. The incidence matrices of tokens and bytes, A and B, give the overlaps as A B'. The
offsets at which tokens of both end cut a text into groups; the incidence matrices of token ids and groups give, by the
same product, how often two ids share a group.

Neither tokenizer joins what stands on both sides of a single blank between words. So each different word of a task is
aligned once, and the links of a text are the product of its words with the links of these words.

Texts are handled in chunks of bounded size. A chunk reports each pair of ids once, with the number of documents that
hold it, so the counts over the corpus need no row for each link.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.byte_tokens import TOGETHER, rank_encoder
from timebill.llm.incidence import Csr
from timebill.llm.word_segments import SegmentMemory, text_runs, words_with_blanks
from timebill.session import Stash

#: Bytes of text in a chunk.
CHUNK = 2 << 20
#: Words whose alignments a task remembers.
REMEMBERED = 500_000
#: An id pair is the first id shifted by so many bits, and the second.
ID_BITS = 20

Encoder = Callable[[list[str]], list[list[int]]]


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, all other bytes for the letters from U+0100 on, in order.
    """
    seen = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_encoder(tokenizer_file: str) -> tuple[Encoder, list[bytes]]:
    """Encoder of a byte-level vocabulary, and the bytes of each id. Special tokens in texts are plain text.

    Ids that follow the order of merges serve as ranks, which encode several times faster. Texts too long for that way
    are encoded by the tokenizer itself, as is everything if the ids don't follow the merges.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_file(tokenizer_file), byte_letters()
    tokenizer.encode_special_tokens = True
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    raw = [bytes(letters[c] for c in name) if all(c in letters for c in name) else b"" for name in names]
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    with open(tokenizer_file, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    joined = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges]
    if joined != names[256:256 + len(joined)]:
        return lambda texts: list(map(whole, texts)), raw
    quick = rank_encoder({piece: i for i, piece in enumerate(raw[:256 + len(joined)])})
    return lambda texts: [quick(text) if len(text) <= TOGETHER else whole(text) for text in texts], raw


def piece_encoder(model_file: str) -> tuple[Encoder, list[bytes]]:
    """Encoder of a SentencePiece vocabulary that puts a blank before each text itself, and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    raw = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
           for i, name in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return lambda texts: model.encode([text[1:] for text in texts], num_threads=1), raw


class WordAlignments:
    """Alignments of words by number. Every word starts with a blank."""

    #: Columns of ``sums``: tokens of both kinds, groups, links, overlaps, and whether the bytes differ.
    SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps", "differs")

    def __init__(self, one: tuple[Encoder, list[bytes]], other: tuple[Encoder, list[bytes]]):
        self.sides = one, other
        self.lengths = [np.array([len(x) for x in raw], np.int64) for _, raw in self.sides]
        # The text of an id and what follows it: another id of its side, the other side, or the next group.
        self.written = np.array([b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(max(map(len, self.lengths)))], object)
        self.sums = np.zeros((0, len(self.SUMS)), np.int64)
        self.links = Csr(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 1 << (2 * ID_BITS))
        self.groups: list[bytes] = []

    def add(self, words: list[str]) -> range:
        """Align new words; returns their numbers."""
        first, size = len(self.groups), [word.encode("utf-8", "replace") for word in words]
        found = [encode(words) for encode, _ in self.sides]
        same = np.array([all(b"".join(map(raw.__getitem__, ids[i])) == word for ids, (_, raw) in zip(found, self.sides, strict=True))
                         for i, word in enumerate(size)], bool)
        words_of, ids, ends = [], [], []
        for side, lengths in zip(found, self.lengths, strict=True):
            counts = np.where(same, np.fromiter(map(len, side), np.int64, len(words)), 0)
            flat = np.fromiter((i for row, good in zip(side, same.tolist(), strict=True) if good for i in row), np.int64, counts.sum())
            words_of.append(np.repeat(np.arange(len(words)), counts))
            ids.append(flat)
            ends.append(np.cumsum(lengths[flat]))
        height, total = len(words), int(ends[0][-1]) if len(ends[0]) else 0
        # Which token covers which byte, over all words one after the other.
        bytes_of = [Csr(np.concatenate([[0], end]), np.arange(total), np.ones(total, np.int64), total) for end in ends]
        overlaps = bytes_of[0].times(bytes_of[1].transposed())
        # A group ends where tokens of both sides end.
        borders = np.intersect1d(*ends)
        group = [np.searchsorted(borders, end) for end in ends]
        word_of_group = words_of[0][np.searchsorted(ends[0], borders)]
        # Rows of the first matrix are a word's different ids, so equal tokens in a group count by their number.
        names, row = np.unique(words_of[0] << ID_BITS | ids[0], return_inverse=True)
        one = Csr.add_up(row, group[0], np.ones(len(row), np.int64), len(names), len(borders))
        other = Csr.add_up(group[1], ids[1], np.ones(len(ids[1]), np.int64), len(borders), 1 << ID_BITS)
        shared = one.times(other)
        name = names[shared.rows]
        links = Csr.add_up(name >> ID_BITS, (name & ((1 << ID_BITS) - 1)) << ID_BITS | shared.columns, shared.values, height, self.links.width)
        count = lambda words, weights=None: np.bincount(words, weights, height).astype(np.int64)
        sums = np.stack([count(words_of[0]), count(words_of[1]), count(word_of_group), count(links.rows, links.values),
                         count(words_of[0][overlaps.rows]), ~same], axis=1).astype(np.int64)
        self.sums = np.concatenate([self.sums, sums])
        self.links = Csr(np.concatenate([self.links.starts, self.links.starts[-1] + links.starts[1:]]),
                         np.concatenate([self.links.columns, links.columns]), np.concatenate([self.links.values, links.values]), self.links.width)
        self.groups += self._write(group, ids, np.bincount(words_of[0], minlength=height) + np.bincount(words_of[1], minlength=height))
        return range(first, first + height)

    def _write(self, group: list[np.ndarray], ids: list[np.ndarray], sizes: np.ndarray) -> list[bytes]:
        """``a1,a2|b1;`` for every group of every word."""
        run = np.concatenate([2 * group[0], 2 * group[1] + 1])
        order = np.argsort(run, kind="stable")
        run, flat = run[order], np.concatenate(ids)[order]
        last = np.diff(run, append=-1) != 0
        written = self.written[np.where(last, 1 + run % 2, 0) * (len(self.written) // 3) + flat].tolist()
        ends = np.cumsum(sizes).tolist()
        return [b"".join(written[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


def _aligned_chunks(one: tuple[str, Callable], other: tuple[str, Callable]):
    """Texts to chunks: results of each document, its links by pair, and the pairs with their numbers of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, number = [make(file) for file, make in (one, other)], TaskContext.get().partitionId() << 32
        state: list[WordAlignments] = []

        def start():
            state[:] = [WordAlignments(*sides)]
            return state[0].add

        memory = SegmentMemory(start, REMEMBERED)
        for batch in batches:
            for part in text_runs(batch, 1, CHUNK):
                texts = [words_with_blanks(" " + text) if text else [] for text in part.column(1).to_pylist()]
                number_of, sizes = memory.learn(texts), np.array([len(words) for words in texts])
                known = state[0]
                words = np.fromiter((number_of(word) for text in texts for word in text), np.int64, sizes.sum())
                doc = np.repeat(np.arange(len(texts)), sizes)
                sums = np.zeros((len(texts), len(known.SUMS)), np.int64)
                for i in range(len(known.SUMS)):
                    sums[:, i] = np.bincount(doc, known.sums[words, i], len(texts))
                bad = sums[:, -1] > 0
                sums[bad] = 0
                ends = np.cumsum(sizes).tolist()
                spelled = ["" if good else hashlib.sha256(b"".join(map(known.groups.__getitem__, words[a:b].tolist()))[:-1]).hexdigest()
                           for a, b, good in zip([0, *ends], ends, (bad | (sizes == 0)).tolist(), strict=False)]
                some = ~bad[doc]
                held = Csr.add_up(doc[some], words[some], np.ones(some.sum(), np.int64), len(texts), len(known.groups)).times(known.links)
                pairs, place, docs = np.unique(held.columns, return_inverse=True, return_counts=True)
                lists = [pa.array([x]) for x in (sums[:, i] for i in range(len(known.SUMS) - 1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), part.column(0)), *lists, pa.array([spelled]),
                     *(pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (held.starts, place, held.values)),
                     pa.array([pairs], pa.list_(pa.int64())), pa.array([docs], pa.list_(pa.int64()))],
                    ["chunk", "doc_id", *known.SUMS[:-1], "groups_sha256", "starts", "place", "times", "pairs", "docs"])
                number += 1

    return run


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the counts of their pairs to one row for each document."""
    names = ["doc_id", *WordAlignments.SUMS[:-1], "groups_sha256"]
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            starts, place, times = (np.frombuffer(row[name].as_py(), np.int32) for name in ("starts", "place", "times"))
            counts = row["counts"].values
            best, total = (np.zeros(0, np.int64) if counts is None else counts.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
                           for name in ("best", "total"))
            links = Csr(starts, place, times.astype(np.int64), len(total))
            sums = [np.bincount(links.rows, links.values * weight[place], links.height).astype(np.int64) for weight in (best, total)]
            yield pa.RecordBatch.from_arrays([*(row[name].values for name in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, stash: Stash) -> DataFrame:
    """How the tokens of two vocabularies align on every whole text, with a blank put before it.

    Columns: doc_id, the numbers of tokens (n_a, n_b), groups, links and overlaps, groups_sha256, n_best and count_sum.
    A link is a pair of tokens that share a group, an overlap one whose bytes overlap. The count of two ids is the number
    of documents in which they are linked. count_sum adds up the counts of a document's links; n_best is the number of
    links whose count is the highest that the first id has with any. groups_sha256 is a digest of the ids by group.

    Null and empty texts, and those that either vocabulary does not give back byte by byte, have no tokens: zeros and an
    empty digest. Repeated rows count as often as they occur.
    """
    picked = docs.select("doc_id", F.col("text").cast("string"))
    key = picked.schema["doc_id"].dataType.simpleString()
    sums = ", ".join(f"{name} array<bigint>" for name in WordAlignments.SUMS[:-1])
    chunks = stash(picked.mapInArrow(
        _aligned_chunks((byte_level_file, byte_level_encoder), (piece_file, piece_encoder)),
        f"chunk bigint, doc_id array<{key}>, {sums}, groups_sha256 array<string>, starts binary, place binary, times binary, "
        "pairs array<bigint>, docs array<bigint>"), "aligned-chunks")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "p")).select("chunk", "place", "p.pairs", "p.docs")
    counts = stash(pairs.groupBy("pairs").agg(F.sum("docs").alias("total")), "pair-counts")
    first = F.shiftright("pairs", ID_BITS).alias("first")
    highest = counts.groupBy(first).agg(F.max("total").alias("highest"))
    ranked = counts.select("*", first).join(highest, "first").select("pairs", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    back = pairs.join(ranked, "pairs").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("counts"))
    own = ", ".join(f"{name} bigint" for name in WordAlignments.SUMS[:-1])
    return chunks.drop("pairs", "docs").join(back, "chunk", "left").mapInArrow(
        _weigh, f"doc_id {key}, {own}, groups_sha256 string, n_best bigint, count_sum bigint")
