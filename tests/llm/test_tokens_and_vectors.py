"""Packing, token alignment and whitening against plain versions of the same, on small built tables."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from timebill.llm import best_fit_packing, jobs, token_alignment, whitening
from timebill.llm.incidence import Csr
from timebill.llm.word_segments import words_with_blanks
from timebill.session import Stash

DOCS = "doc_id bigint, text string, n_a string"


def odd_texts() -> list[str | None]:
    """Made up for the test: white space of all kinds, marks of vocabularies, scripts without blanks, long runs."""
    rng, parts = random.Random(3), ["the", "Of", " ", "  ", "\n", "\n ", "\t", "don't", "'s", "é", "é", "東京都", "▁", " ", " ", "<|endoftext|>",
                                    "<s>", "😀", "\x00", "\x1c", "12345", "...", "ΟΔΟΣ", "ß", "́"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(120)]
    return [None, "", " ", "a", "a", "x" * 5000, "word " * 9000, *mixed]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 50 == 3 else i // 2, text, "clashing name") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_product_of_sparse_matrices(monkeypatch):
    monkeypatch.setattr("timebill.llm.incidence.EXPANDED", 7)  # many runs, some of which cut a row
    rng = np.random.default_rng(0)
    for height, inner, width in ((5, 7, 3), (1, 1, 1), (9, 4, 20), (3, 2, 2)):
        one, other = (rng.integers(0, 3, shape) * (rng.random(shape) < 0.4) for shape in ((height, inner), (inner, width)))
        a, b = (Csr.add_up(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (one, other))
        found = np.zeros((height, width), np.int64)
        product = a.times(b)
        found[product.rows, product.columns] = product.values
        assert (found == one @ other).all()
        assert (np.diff(a.transposed().starts) == (one > 0).sum(axis=0)).all()


def test_words_have_the_tokens_of_their_text():
    for load, name in ((token_alignment.byte_level_encoder, jobs.BYTE_MODEL), (token_alignment.piece_encoder, jobs.PIECE_MODEL)):
        encode, _ = load(jobs.tokenizer_file(name))
        # A text with a literal word mark is not given back byte by byte, so the cut does not matter there.
        for text in (text for text in odd_texts() if text and "▁" not in text):
            whole, words = encode([" " + text])[0], encode(words_with_blanks(" " + text))
            assert [i for ids in words for i in ids] == list(whole), repr(text)


def test_alignment_equals_brute_force(spark, docs):
    found = token_alignment.align_tokens(docs, jobs.tokenizer_file(jobs.BYTE_MODEL), jobs.tokenizer_file(jobs.PIECE_MODEL), Stash(spark, "test-alignment"))
    sides = (token_alignment.byte_level_encoder(jobs.tokenizer_file(jobs.BYTE_MODEL)), token_alignment.piece_encoder(jobs.tokenizer_file(jobs.PIECE_MODEL)))
    documents, holding = [], collections.Counter()
    for row in docs.collect():
        whole = " " + (row.text or "")
        ids = [encode([whole])[0] for encode, _ in sides]
        spans, same = [], bool(row.text)
        for own, (_, raw) in zip(ids, sides, strict=True):
            ends = np.cumsum([len(raw[i]) for i in own])
            spans.append([(end - len(raw[i]), end) for i, end in zip(own, ends, strict=True)])
            same &= b"".join(raw[i] for i in own) == whole.encode()
        if not same:
            documents.append((row.doc_id, 0, 0, 0, None, 0, ""))
            continue
        borders = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups = [tuple([i for i, (start, end) in zip(own, span, strict=True) if low <= start and end <= high] for own, span in zip(ids, spans, strict=True))
                  for low, high in zip([0, *borders], borders, strict=False)] if len(borders) < 2000 else None
        if groups is None:  # a long text of equal words: one group for each
            groups = [([a], [b]) for a, b in zip(*ids, strict=True)]
        links = collections.Counter((a, b) for one, other in groups for a in one for b in other)
        holding.update(links.keys())
        overlaps = sum(max(a[0], b[0]) < min(a[1], b[1]) for a in spans[0] for b in spans[1]) if len(borders) < 2000 else len(borders)
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        documents.append((row.doc_id, len(ids[0]), len(ids[1]), len(groups), links, overlaps, hashlib.sha256(spelled.encode()).hexdigest()))
    highest = collections.defaultdict(int)
    for (a, _), count in holding.items():
        highest[a] = max(highest[a], count)
    want = collections.Counter()
    for doc, n_a, n_b, groups, links, overlaps, digest in documents:
        links = links or {}
        want[doc, n_a, n_b, groups, sum(links.values()), overlaps, digest, sum(n for pair, n in links.items() if holding[pair] == highest[pair[0]]),
             sum(n * holding[pair] for pair, n in links.items())] += 1
    assert collections.Counter(map(tuple, found.collect())) == want
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_overlaps", "groups_sha256", "n_best", "count_sum"]


def test_packing_keeps_every_token_and_wastes_little(spark, docs):
    capacity, file = 256, jobs.tokenizer_file(jobs.WORD_MODEL)
    rows = best_fit_packing.pack_documents(docs, file, Stash(spark, "test-packing"), capacity).collect()
    tokenizer, want = Tokenizer.from_file(file), collections.Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), capacity):
            want[row.doc_id, at // capacity, at, np.array(ids[at:at + capacity], "<u4").tobytes()] += 1
    assert collections.Counter((r.doc_id, r.piece, r.start, bytes(r.tokens)) for r in rows) == want
    assert all(r.length == len(r.tokens) // 4 and r.ids_crc32 == zlib.crc32(r.tokens) for r in rows)
    assert_packed(rows, capacity, 0)


def assert_packed(rows, capacity: int, spare: int) -> None:
    """No gaps, no overflow, and at most ``spare`` sequences more than the tokens need."""
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        held.sort()
        assert [offset for offset, _ in held] == np.cumsum([0, *(length for _, length in held)]).tolist()[:-1]
        assert sum(length for _, length in held) <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + spare


def test_packing_over_many_blocks(spark):
    rng = np.random.default_rng(5)
    lengths = np.minimum(2048, rng.lognormal(5.5, 1, 6000).astype(int) + 1)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "key bigint, length bigint")
    places = best_fit_packing.pack_pieces(pieces, Stash(spark, "test-blocks"), block_pieces=300)
    rows = places.join(pieces, "key").collect()
    assert len(rows) == 6000
    assert_packed(rows, 2048, 2)


def test_crossing_improves_on_best_fit():
    # Pieces of a quarter to a half of a sequence: the longest first leaves gaps that no piece fills.
    lengths = np.random.default_rng(0).integers(250, 500, 200)
    first = best_fit_packing.best_fit(lengths, np.argsort(-lengths, kind="stable"), 1000)
    found = best_fit_packing.evolve(lengths, [], 1000, 40, np.random.default_rng(1))[0]
    assert best_fit_packing.fills(lengths, found).max() <= 1000
    assert found.max() < first.max()


def test_whitening_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(80, 6)) * [3, 1, 2, 0.5, 4, 0.1]).round(3)
    rows = [(i, x.tolist()) for i, x in enumerate(good)] + [(500, good[0].tolist()), (None, good[1].tolist())]
    rows += [(600, None), (601, []), (602, [1.0] * 5 + [float("nan")]), (603, [1.0] * 5 + [None]), (604, [float("inf")] * 6), (605, [1.0, 2.0]), (606, [2.0, 5.0])]
    table = spark.createDataFrame([(i, x, "clash") for i, x in rows], "vec_id bigint, embedding array<double>, x string")
    found = whitening.whiten(table, Stash(spark, "test-whitening")).collect()
    x = np.floor(good * 256).astype(int)
    n, total = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    by = {(r.vec_id, r.component): r for r in found}
    assert len(found) == 82 * 4 + 2 and {r.vec_id for r in found} == {*range(80), 500, None, 605, 606}
    for k in range(4):
        own = np.array([by[i, k + 1].whitened for i in range(80)])
        plain = (x - total / n) @ vectors[:, k] / np.sqrt(values[k])
        assert min(np.abs(own - plain).max(), np.abs(own + plain).max()) < 1e-9
        assert by[500, k + 1].whitened == by[0, k + 1].whitened
        assert by[7, k + 1].explained == pytest.approx(values[k] / values.sum()) and by[7, k + 1].identity_error < 1e-9
        assert int(by[7, k + 1].deviation) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[7], total, strict=True))
    # Two vectors of their own length differ along one line.
    assert abs(by[605, 1].whitened) == pytest.approx(1) and by[605, 1].n == 2


def test_components_of_ties_and_flat_matrices():
    for matrix, size in ((np.eye(6), 4), (np.diag([5.0, 5, 5, 5, 5, 1]), 4), (np.diag([3, 2, 0, 0.0]), 2), (np.ones((4, 4)), 1), (np.zeros((3, 3)), 0), (np.array([[2.0]]), 1)):
        values, vectors = whitening.largest_components(matrix, 4)
        assert len(values) == size and (np.diff(values) <= 1e-12).all()
        assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(size))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert best_fit_packing.pack_documents(empty, jobs.tokenizer_file(jobs.WORD_MODEL), Stash(spark, "test-empty")).count() == 0
    assert token_alignment.align_tokens(empty, jobs.tokenizer_file(jobs.BYTE_MODEL), jobs.tokenizer_file(jobs.PIECE_MODEL), Stash(spark, "test-empty")).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), Stash(spark, "test-empty")).count() == 0


def test_byte_level_ids_equal_the_tokenizers_own():
    file = jobs.tokenizer_file(jobs.BYTE_MODEL)
    tokenizer, (encode, _) = Tokenizer.from_file(file), token_alignment.byte_level_encoder(file)
    tokenizer.encode_special_tokens = True
    texts = [" don't", " <|endoftext|>", " a\x00b", " 日本語😀", "  \n\n x  ", " 1234,5!?", " " + "ab" * 150_000, " " * 1_200_000, "'ll", " é́ß"]
    assert encode(texts) == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
