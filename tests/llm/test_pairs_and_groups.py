"""Near copies of texts and vectors, url aliases and components, against brute force over small rows."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from timebill.llm.components import connected_components
from timebill.llm.embedding_dedup import Forest, near_vectors
from timebill.llm.simhash import bucket_links, keep_one_of_each, near_duplicates
from timebill.llm.url_filter import UrlRule, declared_links, declared_target, judge_urls
from timebill.session import Stash


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.fixture
def stash(spark):
    return Stash(spark, "llm-tests")


def test_components_match_union_find(spark, stash):
    chance = random.Random(4)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(220)] + [(500, i) for i in range(501, 560)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(7, 7)]
    edges = spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges, stash).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == union_find(nodes, [link for link in links if link[0] != link[1]])


def simple_fingerprint(text):
    words = [w.lower() if w.isascii() else w for w in (text or "").split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, stash):
    chance, rows = random.Random(1), []
    for group in range(12):
        words = [f"w{chance.randrange(400)}" for _ in range(300)]
        for _ in range(5):
            copy = list(words)
            if chance.random() < 0.8:
                copy[chance.randrange(300)] = "Changed"
            rows.append((" ".join(copy),))
    rows += [(None,), ("",), (" \n ",), ("one",), ("One",), ("é",)]
    rows = [(1000 - i, text, "x") for i, (text,) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    marks = {i: simple_fingerprint(text) for i, text, _ in rows}
    want = union_find(marks, [(a, b) for a, b in itertools.combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 2])
    found = near_duplicates(docs, stash).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == want
    assert len(set(want.values())) < len(rows) - 20
    kept = keep_one_of_each(docs, stash)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_copies_of_repeated_and_missing_ids(spark, stash):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "q")], "doc_id bigint, text string")
    found = sorted(near_duplicates(docs, stash).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert keep_one_of_each(docs, stash).count() == 4
    assert near_duplicates(docs.limit(0), stash).count() == 0


def test_vector_links_match_brute_force(spark, stash):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(60, 16))
    vectors = np.concatenate([centres[i % 60] + random_.normal(size=16) * 0.12 for i in range(900)]).reshape(-1, 16)
    vectors = np.concatenate([vectors, vectors[:5], vectors[:1] * 3]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, [None] + [1.0] * 15, 1), (5004, [], 1),
           (5005, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, n_links int")
    found = {r.vec_id: r for r in near_vectors(table, stash, leaf_rows=64, block_rows=48).collect()}
    assert len(found) == len(rows) + len(odd)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    counts = near.sum(axis=1)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= counts).all() and got.sum() >= 0.97 * counts.sum() > 0
    whole = union_find(range(len(rows)), zip(*np.nonzero(near), strict=True))
    assert np.mean([found[i].component_id == whole[i] for i in range(len(rows))]) > 0.98
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_vectors(table.limit(0), stash).count() == 0
    assert near_vectors(table.where("vec_id > 4999"), stash).count() == len(odd)


@pytest.mark.parametrize("rows", [10_000, 1_000_000, 100_000_000])
def test_links_at_the_threshold_are_found_at_every_size(rows):
    random_ = np.random.default_rng(3)
    sample, one, aslant = (random_.normal(size=(5000, 64)) for _ in range(3))
    sample, one = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (sample, one))
    aslant -= (aslant * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * aslant / np.linalg.norm(aslant, axis=1, keepdims=True)
    forest = Forest.fit(sample, rows, similarity=0.95, recall=0.999, leaf_rows=256, spill=0.3 * np.sqrt(0.1 / 64), seed=17)
    assert forest.meet(one, other).mean() > 0.996


RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "com", "/bad/")]


def test_url_blocks_follow_redirects_unless_allowed(spark, stash):
    page = '<html><head><link rel="canonical" href="{}"></head></html>'
    rows = [
        (1, "http://www.Example.org/es/1?x#y", None),                    # a rule blocks it
        (2, "https://a.b.example.org/en/1", None),                       # a shorter rule allows it
        (3, "http://one.net/a", page.format("http://two.net/b")),        # one -> two -> blocked page
        (4, "http://two.net/b", '<meta http-equiv="refresh" content="0; url=http://shop.com/bad/1">'),
        (5, "https://www.shop.com/bad/1/", None),
        (6, "HTTP://One.net/a#top", ""),                                 # the same page as 3
        (12, "https://one.net/a", ""), (13, "http://one.net/a/", ""),    # others, as no link says that they are the same
        (7, "http://three.net/c", page.format("http://shop.com/bad/2")),  # blocked, but an alias is allowed by rule
        (8, "http://fine.org/c", page.format("http://three.net/c")),
        (9, None, None), (10, "no address", None), (11, "http://notexample.org.net", None),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, declared_links(pages), stash).collect()}
    assert found[1] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("a.b.example.org", "/en/1", "org/", "allow")
    assert found[5] == ("www.shop.com", "/bad/1/", "com/bad/", "block")
    assert [found[i][3] for i in (3, 4, 6)] == ["block"] * 3
    assert found[12][3] == found[13][3] == "allow"
    assert found[7][2:] == (None, "allow") and found[8][2:] == ("org/", "allow")
    assert found[9] == ("", "", None, "allow") == found[10]
    assert found[11] == ("notexample.org.net", "", None, "allow")
    empty = pages.limit(0)
    assert judge_urls(empty, RULES, declared_links(empty), stash).count() == 0
    assert judge_urls(pages, [], declared_links(pages).where(F.lit(False)), stash).where("verdict = 'block'").count() == 0


@pytest.mark.parametrize("tag, target", [
    ('<link rel="canonical" href="/news/1?a=1&amp;b=2">', "http://site.net/news/1?a=1&b=2"),
    ("<link href='//other.net/x' rel='nofollow canonical'>", "http://other.net/x"),
    ("<LINK REL=canonical HREF=../up>", "http://site.net/up"),
    ('<link rel="canonical" href=" https://other.net/y ">', "https://other.net/y"),
    ('<link rel="canonical" href="?page=2">', "http://site.net/dir/page?page=2"),
    ('<link rel="canonical" href="http://[broken/">', None),
    ('<link rel="canonical" href="mailto:me">', None),
    ('<link rel="stylesheet" href="/canonical.css">', None),
    ('<meta http-equiv="Refresh" content="0; URL=\'next\'">', "http://site.net/dir/next"),
    ('<meta http-equiv="refresh" content="30">', None),
    ('<meta name="refresh" content="0; url=/x">', None),
])
def test_declared_targets_are_resolved(tag, target):
    assert declared_target("http://site.net/dir/page", tag) == target


def test_links_in_comments_and_scripts_do_not_count(spark, stash):
    tag = '<link rel="canonical" href="/bad/{}">'
    rows = [(1, "http://shop.com/1", f"<!-- {tag.format(1)} --><p>"), (2, "http://shop.com/2", f"<script>'{tag.format(2)}'</script>"),
            (3, "http://shop.com/3", f"<head>{tag.format(3)}"), (4, "http://shop.com/4", "<!--" * 100_000 + "<link " * 100_000),
            (3, "http://shop.com/3", f"<head>{tag.format(3)}")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = judge_urls(pages, RULES, declared_links(pages), stash)
    # The blocked address is no page itself.
    assert sorted((r.page_id, r.verdict) for r in found.collect()) == [(1, "allow"), (2, "allow"), (3, "block"), (3, "block"), (4, "allow")]


def test_links_of_a_bucket_compared_in_parts(spark, stash):
    numbers = np.random.default_rng(4)
    low = np.unique(numbers.integers(0, 1 << 20, 400))  # all in the buckets that share the upper bits
    reps = spark.createDataFrame([(int(x), i) for i, x in enumerate(low)], "fingerprint bigint, rep bigint")
    whole, parts = (connected_components(bucket_links(reps, 2, stash, size), stash) for size in (1 << 14, 30))
    expected = sorted(map(tuple, whole.collect()))
    assert expected and sorted(map(tuple, parts.collect())) == expected


def test_a_text_that_shares_its_id_with_a_copy_stays(spark, stash):
    one, other = "one text of several words in a row", "quite another line that nobody has copied"
    docs = spark.createDataFrame([(1, one, "a"), (2, one, "b"), (2, other, "c")], "doc_id bigint, text string, text_key string")
    assert sorted(r.text_key for r in keep_one_of_each(docs, stash).collect()) == ["a", "c"]
