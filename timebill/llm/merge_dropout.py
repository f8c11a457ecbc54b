"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merges are taken best first from an agenda, as the vocabulary's own encoder does. Each candidate merge is
skipped if a keyed hash of it falls under the dropout rate. The key is made of the text and the word's place in it, so
every occurrence of a word is segmented anew, and a rerun repeats it exactly. Every segmentation decodes to the text it
came from.

A blank becomes the word mark U+2581 and one more stands before the text. No piece of the vocabulary has a mark after
another character, so texts are cut before each run of marks. A word is encoded once for each choice of skipped merges.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MIX = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: Segmentations that a task remembers, and words that it looks up at a time.
REMEMBERED, LOOKED_UP = 1_000_000, 1 << 16
#: A remembered segmentation goes by the number of its word, in so many bits, and one bit for each merge that may be skipped.
NUMBER_BITS, MERGE_BITS = 21, 42
#: Listing a word's possible merges pays once so many of the words looked up together are equal.
OFTEN = 4
#: No piece. Vocabularies have fewer pieces than this.
NONE = 0xFFFF
#: Words of so many characters are encoded together, at most ``ABREAST`` at once, which a processor's cache holds.
WIDTHS, ABREAST = ((1, 6), (7, 9), (10, 13), (14, 20), (21, 32)), 4096
#: Characters of text that are encoded at a time.
TOGETHER = 1 << 20


def keyed_hash(key: int, *parts: int) -> int:
    """A 32-bit hash of small numbers under a key."""
    for part in parts:
        key = ((key ^ part) * MIX) & MASK
        key ^= key >> 31
    return key * MIX >> 32 & 0xFFFFFFFF


def keyed_hashes(keys: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    """``keyed_hash`` of many keys and numbers at once."""
    for part in parts:
        keys = (keys ^ part.astype(np.uint64)) * np.uint64(MIX)
        keys ^= keys >> np.uint64(31)
    return keys * np.uint64(MIX) >> np.uint64(32)


class PairTable:
    """Looks up many pairs of ranks at once: a hash table with open addressing in two arrays."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.pairs, self.joined = np.full(1 << self.bits, 0xFFFFFFFF, np.uint32), np.full(1 << self.bits, NONE, np.uint16)
        left, right, joined = np.array(pairs, np.uint32).reshape(-1, 3).T
        wanted, slots = left << np.uint32(16) | right, self._slots(left, right)
        while len(wanted):
            # Of the pairs that want one free slot, the last written gets it; the others move on.
            free = self.pairs[slots] == 0xFFFFFFFF
            self.pairs[slots[free]] = wanted[free]
            placed = self.pairs[slots] == wanted
            self.joined[slots[placed]] = joined[placed]
            wanted, joined, slots = wanted[~placed], joined[~placed], (slots[~placed] + 1) % len(self.pairs)

    def _slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left.astype(np.uint32) * np.uint32(0x9E3779B1)) ^ (right.astype(np.uint32) * np.uint32(0x85EBCA77))
        return (mixed * np.uint32(0xC2B2AE3D) >> np.uint32(32 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair joins into, or NONE."""
        wanted, slots = left.astype(np.uint32) << np.uint32(16) | right, self._slots(left, right)
        there = self.pairs[slots]
        found = np.where(there == wanted, self.joined[slots], NONE).astype(np.uint16)
        look = np.nonzero((there != wanted) & (there != 0xFFFFFFFF))
        while len(look[0]):
            slots[look] = (slots[look] + 1) % len(self.pairs)
            there = self.pairs[slots[look]]
            hit = there == wanted[look]
            found[tuple(x[hit] for x in look)] = self.joined[slots[look]][hit]
            look = tuple(x[~hit & (there != 0xFFFFFFFF)] for x in look)
        return found


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id. ``ranks`` gives the order in which merges into a piece are taken."""

    pieces: list[str]
    ranks: dict[str, int]
    byte_ids: list[int]
    #: The end of a document, and filling: ids that no text is encoded to.
    end_id: int
    fill_id: int

    @staticmethod
    def load(model_file: str) -> PieceVocabulary:
        """Read a byte-pair vocabulary with byte fallback from a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces, byte_ids = [model.id_to_piece(i) for i in ids], [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback, so its segmentations may lose characters")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i))]
        if any(MARK in pieces[i].lstrip(MARK) for i in plain):
            raise ValueError(f"{model_file} has pieces that reach over a word mark")
        plain.sort(key=lambda i: -model.get_score(i))
        fill = model.pad_id() if model.pad_id() >= 0 else model.unk_id()
        return PieceVocabulary(pieces, {pieces[i]: rank for rank, i in enumerate(plain)}, byte_ids, model.eos_id(), fill)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {piece: i for i, piece in enumerate(self.pieces) if piece in self.ranks}

    @cached_property
    def raw(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        raw = [piece.replace(MARK, " ").encode() if piece in self.ranks else b"" for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            raw[i] = bytes([byte])
        return raw

    def encode_word(self, word: str, dropout: float, key: int) -> list[int]:
        """Piece ids of one word. Equal words and keys give equal ids."""
        ranks, limit = self.ranks, int(dropout * (1 << 32))
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[int, int, str]] = []

        def candidate(left: int) -> tuple[int, int, str] | None:
            joined = parts[left] + parts[after[left]]
            rank = ranks.get(joined)
            return None if rank is None else (rank, left, joined)

        for i in range(len(parts) - 1):
            if found := candidate(i):
                agenda.append(found)
        heapify(agenda)
        while agenda:
            rank, left, joined = heappop(agenda)
            if parts[left] is None or after[left] >= len(parts) or parts[left] + parts[after[left]] != joined:
                continue  # one of the two has merged meanwhile
            if limit and keyed_hash(key, rank, left) < limit:
                continue
            gone = after[left]
            parts[left], parts[gone], after[left] = joined, None, after[gone]
            if after[left] < len(parts):
                before[after[left]] = left
                if found := candidate(left):
                    heappush(agenda, found)
            if before[left] >= 0 and (found := candidate(before[left])):
                heappush(agenda, found)
        ids: list[int] = []
        for part in parts:
            if part is None:
                continue
            known = self.ids.get(part)
            ids += [known] if known is not None else [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
        return ids

    @cached_property
    def merges(self) -> PairTable:
        """Every pair of pieces that joins into a piece."""
        return PairTable([(self.ranks[piece[:i]], self.ranks[piece[i:]], rank) for piece, rank in self.ranks.items()
                          for i in range(1, len(piece)) if piece[:i] in self.ranks and piece[i:] in self.ranks])

    @cached_property
    def rank_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each single character by code point, and the piece id of each rank."""
        by_character = np.full(0x110000, NONE, np.uint16)
        for piece, rank in self.ranks.items():
            if len(piece) == 1:
                by_character[ord(piece)] = rank
        return by_character, np.array([self.ids[piece] for piece in self.ranks], np.int32)

    def encode_words(self, words: list[str], dropout: float, keys: list[int]) -> list[bytes]:
        """Piece ids (int32 bytes) of many words at once, equal to ``encode_word`` for each.

        All words take their best merge in the same step. Long words and those with characters that only bytes can
        spell go one by one.
        """
        found: list[bytes | None] = [None] * len(words)
        for shortest, longest in WIDTHS:
            mine = [i for i, word in enumerate(words) if shortest <= len(word) <= longest]
            for at in range(0, len(mine), ABREAST):
                self._encode_short(words, mine[at:at + ABREAST], longest, int(dropout * (1 << 32)), keys, found)
        return [np.array(self.encode_word(word, dropout, key), np.int32).tobytes() if ids is None else ids
                for word, key, ids in zip(words, keys, found, strict=True)]

    def _encode_short(self, words: list[str], mine: list[int], width: int, limit: int, keys: list[int],
                      found: list[bytes | None]) -> None:
        by_character, ids = self.rank_tables
        codes = np.array([words[i] for i in mine], f"U{width}").view(np.uint32).reshape(-1, width)
        # Behind the end of a word there is nothing; a NUL character inside of it is spelled in bytes.
        beyond = np.arange(width) >= np.fromiter((len(words[i]) for i in mine), np.int64, len(mine))[:, None]
        parts = np.where(beyond, NONE, by_character[codes]).astype(np.uint16)
        whole = ((parts != NONE) | beyond).all(axis=1)
        rows, parts = np.array(mine)[whole], parts[whole]
        key = np.array([keys[i] for i in rows], np.uint64)
        starts = np.broadcast_to(np.arange(width, dtype=np.uint8), parts.shape).copy()
        columns = np.arange(width)

        def ranks_of(left: np.ndarray, right: np.ndarray, start: np.ndarray, key: np.ndarray) -> np.ndarray:
            joined = self.merges.find(left, right)
            if limit:
                joined[keyed_hashes(key, joined, start) < np.uint64(limit)] = NONE
            return joined

        agenda = np.full(parts.shape, NONE, np.uint16)
        agenda[:, :-1] = ranks_of(parts[:, :-1], parts[:, 1:], starts[:, :-1], key[:, None])
        while len(rows):
            at = agenda.argmin(axis=1)
            line = np.arange(len(rows))
            best = agenda[line, at]
            ended = best == NONE
            if ended.any():
                done = parts[ended]
                held = done != NONE
                spelled, at_byte = ids[done[held]].tobytes(), 0
                for row, size in zip(rows[ended].tolist(), (4 * held.sum(axis=1)).tolist(), strict=True):
                    found[row] = spelled[at_byte:at_byte + size]
                    at_byte += size
                on = ~ended
                rows, parts, starts, key, agenda, at, best = (x[on] for x in (rows, parts, starts, key, agenda, at, best))
                if not len(rows):
                    return
                line = np.arange(len(rows))
            stays = columns <= at[:, None]
            for table in (parts, starts, agenda):
                table[:, :-1] = np.where(stays[:, :-1], table[:, :-1], table[:, 1:])
            parts[:, -1] = agenda[:, -1] = NONE
            parts[line, at] = best
            after = np.minimum(at + 1, width - 1)
            agenda[line, at] = ranks_of(best, np.where(at + 1 < width, parts[line, after], NONE), starts[line, at], key)
            inner = np.flatnonzero(at > 0)
            left = at[inner] - 1
            agenda[inner, left] = ranks_of(parts[inner, left], best[inner], starts[inner, left], key[inner])

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ranks), default=0)

    def merges_in(self, word: str) -> list[int] | None:
        """Every merge that the word could take, as rank << 8 | place; None if they are too many to tell apart by bits."""
        if len(word) > WIDTHS[-1][1]:
            return None
        parts = ((i, self.ranks.get(word[i:j])) for i in range(len(word)) for j in range(i + 2, min(len(word), i + self.longest) + 1))
        found = [rank << 8 | i for i, rank in parts if rank is not None]
        return found if len(found) <= MERGE_BITS else None

    def speller(self, dropout: float) -> Callable[[list[str], np.ndarray], list[bytes]]:
        """Function from words and their keys to piece ids, equal to ``encode_word`` for each.

        The ids depend on the key only through the merges that it skips, so they are remembered by word and skipped
        merges. Rare words and those with too many possible merges are encoded each time.
        """
        limit = int(dropout * (1 << 32))
        # Number 0 stands for the words that are not remembered.
        numbers: dict[str, int] = {}
        merges: list[bytes] = [b""]
        spelled: dict[int | str, bytes] = {}

        def codes_of(words: list[str], keys: np.ndarray) -> tuple[list[int], list[int]]:
            """What each word's ids are remembered by, and which of these hold for one occurrence only."""
            for word, times in Counter(words).items():
                if times >= OFTEN and word not in numbers:
                    possible = self.merges_in(word)
                    numbers[word] = 0 if possible is None else len(merges)
                    if possible is not None:
                        merges.append(np.array(possible, np.uint32).tobytes())
            number = [numbers.get(word, 0) for word in words]
            possible = list(map(merges.__getitem__, number))
            sizes = np.fromiter(map(len, possible), np.int64, len(words)) // 4
            merge, word_of = np.frombuffer(b"".join(possible), np.uint32), np.repeat(np.arange(len(words)), sizes)
            skipped = np.flatnonzero(keyed_hashes(keys[word_of], merge >> 8, merge & 255) < np.uint64(limit))
            word_of = word_of[skipped]
            bit = skipped - (np.cumsum(sizes) - sizes)[word_of] + NUMBER_BITS
            codes = np.array(number, np.uint64)
            alone = np.flatnonzero(codes == 0)
            np.add.at(codes, word_of, np.uint64(1) << bit.astype(np.uint64))
            codes[alone] = alone.astype(np.uint64) | np.uint64(1 << 63)
            return codes.tolist(), codes[alone].tolist()

        def spell(words: list[str], keys: np.ndarray) -> list[bytes]:
            if max(len(spelled), len(numbers)) > REMEMBERED:
                numbers.clear()
                spelled.clear()
                del merges[1:]
            codes, alone = codes_of(words, keys) if limit else (words, [])
            places = dict(zip(codes, range(len(codes)), strict=True))
            new = list(places.keys() - spelled.keys())
            at = [places[code] for code in new]
            spelled.update(zip(new, self.encode_words([words[i] for i in at], dropout, keys[at].tolist()), strict=True))
            found = list(map(spelled.__getitem__, codes))
            for code in alone:
                del spelled[code]
            return found

        return spell

    def encoder(self, dropout: float, seed: int) -> Callable[[list[str], list[int]], list[np.ndarray]]:
        """Function from texts and their keys to piece ids; keeps the words it has met."""
        spell = self.speller(dropout)
        # A literal mark in the text is not a blank: it is spelled in bytes.
        literal = np.array([self.byte_ids[b] for b in MARK.encode()], np.int32).tobytes()
        # A line end that no longer piece holds stands alone, which leaves fewer different words.
        joins = any("\n" in piece and len(piece) > 1 for piece in self.ranks)
        words_in = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if joins else f"{MARK}*[^{MARK}\\n]+|{MARK}+|\\n").findall

        def encode(texts: list[str], text_keys: list[int]) -> list[np.ndarray]:
            words, cut, keys = [], [], [np.zeros(0, np.uint64)]
            for text, key in zip(texts, text_keys, strict=True):
                first, ends = len(words), []
                for place, part in enumerate(text.split(MARK)):
                    words += words_in(("" if place else MARK) + part.replace(" ", MARK))
                    ends.append(len(words))
                cut.append((first, ends))
                places = np.arange(len(words) - first)
                keys.append(keyed_hashes(np.full(len(places), keyed_hash(seed & MASK, key & MASK), np.uint64), places))
            word_keys, ids = np.concatenate(keys), []
            for at in range(0, len(words), LOOKED_UP):
                ids += spell(words[at:at + LOOKED_UP], word_keys[at:at + LOOKED_UP])
            return [np.frombuffer(literal.join(b"".join(ids[a:b]) for a, b in zip([first, *ends], ends, strict=False)), np.int32)
                    for first, ends in cut]

        return encode

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encoder`` was given. The mark before the text is dropped."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """doc_id, ids, n_tokens, decoded and lossless of every whole text.

    ``decoded`` is the text again, made from the ids alone, and ``lossless`` tells whether the two are equal. An empty
    text has no ids. A null text has null ids and a null decoded text, no tokens, and counts as lossless. The
    segmentation depends on the text and the seed alone, so repeated rows get equal ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder(dropout, seed)
        for batch in batches:
            for part in _slices(batch):
                texts = part.column(1).to_pylist()
                some = [text for text in texts if text]
                found = iter(encode(some, [zlib.crc32(text.encode("utf-8", "replace")) for text in some]))
                ids = [next(found) if text else None if text is None else np.zeros(0, np.int32) for text in texts]
                back = [None if x is None else vocabulary.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([0 if x is None else len(x) for x in ids], pa.int64()), pa.array(back, pa.string()),
                     pa.array([a == b for a, b in zip(texts, back, strict=True)], pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "decoded", "lossless"])

    picked = docs.select("doc_id", F.col("text").cast("string"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids array<int>, "
                                  "n_tokens bigint, decoded string, lossless boolean")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``TOGETHER`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    runs = (np.cumsum(sizes) - sizes) // TOGETHER
    starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:], strict=False):
        yield batch.slice(start, end - start)
