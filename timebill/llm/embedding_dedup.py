"""Near-duplicate vectors by a forest of random-projection trees.

Every tree sends a vector down a row of random splits. A vector near a split goes to both sides, so close vectors
seldom part, and further trees make up for the rest. More vectors need deeper trees, which part more pairs, so trees are
added until they find the wanted share of trial pairs. Vectors are compared within leaves, in blocks of bounded size.
The trees' thresholds come from a bounded sample; all vectors are routed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.components import connected_components, spanning_links
from timebill.llm.texts import thinned
from timebill.session import Stash

#: Leaf ids of tree t start at t << TREE_BITS.
TREE_BITS = 48
#: Pairs of vectors that measure what a forest finds.
TRIALS = 8192
#: Links whose leaves are compared at a time.
LINK_SLICE = 1 << 15


@dataclass(frozen=True)
class Forest:
    """``directions[t]`` has one split direction for each level of tree t.

    ``thresholds[t][level]`` has one threshold for each node of the fitted levels. Deeper levels split at the
    projection of the fitted leaf's centre, ``centres[t]``.
    """

    directions: list[np.ndarray]
    thresholds: list[list[np.ndarray]]
    centres: list[np.ndarray]
    spill: float

    @staticmethod
    def fit(sample: np.ndarray, rows: int, similarity: float, recall: float, leaf_rows: int, spill: float, seed: int) -> Forest:
        """Trees deep enough for leaves of about ``leaf_rows`` of ``rows`` vectors, each node split at its median.

        There are as many as it takes for ``recall`` of the trial pairs to share a leaf. A trial pair is a vector of the
        sample and one in a random direction from it, just similar enough.
        """
        random, size = np.random.default_rng(seed), sample.shape[1]
        depth = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf_rows))))
        fitted = min(depth, max(0, int(np.log2(max(len(sample), 1) / 16))))
        directions, thresholds, centres = [], [], []
        one = sample[random.integers(len(sample), size=TRIALS)]
        aslant = random.normal(size=one.shape)
        aslant -= (aslant * one).sum(axis=1, keepdims=True) * one
        aslant /= np.maximum(np.linalg.norm(aslant, axis=1, keepdims=True), 1e-9)
        other = similarity * one + np.sqrt(max(0.0, 1 - similarity ** 2)) * aslant
        parted = np.arange(TRIALS)
        while not directions or len(parted) > (1 - recall) * TRIALS:
            split = np.linalg.qr(random.normal(size=(size, size)))[0]
            split = np.concatenate([split, random.normal(size=(size, max(0, depth - size))) / np.sqrt(size)], axis=1)[:, :depth]
            node, levels, places = np.zeros(len(sample), np.int64), [], sample @ split
            for level in range(fitted):
                cut = np.zeros(1 << level)
                for i in np.unique(node):
                    cut[i] = np.median(places[node == i, level])
                levels.append(cut)
                node = 2 * node + (places[:, level] > cut[node])
            centre = np.zeros((1 << fitted, size))
            np.add.at(centre, node, sample)
            directions.append(split)
            thresholds.append(levels)
            centres.append(centre / np.maximum(np.bincount(node, minlength=1 << fitted), 1)[:, None])
            tree = Forest(directions[-1:], thresholds[-1:], centres[-1:], spill)
            parted = parted[~tree.meet(one[parted], other[parted])]
        return Forest(directions, thresholds, centres, spill)

    def meet(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the vectors in equal rows share a leaf."""
        places = [set(zip(*(x.tolist() for x in self.leaves(vectors)), strict=True)) for vectors in (one, other)]
        found = np.zeros(len(one), bool)
        found[[row for row, _ in places[0] & places[1]]] = True
        return found

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf id) pairs, sorted by both. A row is in one or more leaves of every tree."""
        rows, leaves = [], []
        for tree, split in enumerate(self.directions):
            places, row, node = vectors @ split, np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            fitted = len(self.thresholds[tree])
            deeper = self.centres[tree] @ split
            for level in range(split.shape[1]):
                cut = self.thresholds[tree][level][node] if level < fitted else deeper[node >> (level - fitted), level]
                beyond = places[row, level] - cut
                low, high = beyond <= self.spill, beyond > -self.spill
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
            rows.append(row)
            leaves.append(node + (tree << TREE_BITS))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of length 1, in double precision, from an Arrow column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, stash: Stash, similarity: float = 0.95, recall: float = 0.999, leaf_rows: int = 256,
                 spill: float = 0.3, max_sample: int = 20_000, block_rows: int = 1024, seed: int = 17) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors link if their cosine is at least ``similarity``. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id that can be reached, and kept marks the vector that stands for its component.
    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing. Vectors of each length
    are compared among themselves. Equal vectors count once in the comparison and with all their rows in n_links.

    ``spill`` widens every split, in units of the spread that a split direction shows between two vectors that are
    just similar enough. ``recall`` is the share of links at the threshold to be found, whatever the number of vectors:
    the number of trees follows from it. Closer links are found more often.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    found = vectors.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for (width,) in vectors.where(sound).select(F.size("vector")).distinct().collect():
        own = vectors.where(sound & (F.size("vector") == width))
        found = found.union(_linked(own, width, stash, similarity, recall, leaf_rows, spill, max_sample, block_rows, seed))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _linked(vectors: DataFrame, width: int, stash: Stash, similarity: float, recall: float, leaf_rows: int, spill: float,
            max_sample: int, block_rows: int, seed: int) -> DataFrame:
    """vec_id, n_links and component_id of sound vectors of one length."""
    distinct = stash(vectors.groupBy("vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    sample = thinned(distinct.select("rep", "vector"), "rep", max_sample, total).toArrow().sort_by("rep")
    spread = float(np.sqrt((2 - 2 * similarity) / width))
    forest = Forest.fit(unit_rows(sample["vector"].combine_chunks()), total, similarity, recall, leaf_rows,
                        spill * spread, seed)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit_rows(batch.column(2))
                row, leaf = forest.leaves(units)
                bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in units], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(leaf))], ["rep", "copies", "vector", "leaves"])

    routed = stash(distinct.select("rep", "copies", "vector").mapInArrow(
        route, "rep bigint, copies bigint, vector binary, leaves array<bigint>"), "routed-vectors")
    # A leaf of more than block_rows vectors is cut into blocks, and every two of its blocks meet in a task of their own.
    blocks = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).where("blocks > 1")
    mine = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    placed = routed.select("*", F.explode("leaves").alias("leaf")).join(blocks, "leaf", "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).withColumn("mine", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = placed.select("leaf", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine",
                          "rep", "copies", "vector", "leaves")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = key
        rep, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        units = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
        left, right = (np.flatnonzero(rows["mine"].to_numpy() == block) for block in (low, high))
        a, b = np.nonzero(units[left] @ units[right].T >= similarity)
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        # Two vectors may share several leaves. The link belongs to the first of them.
        most = max(map(len, rows["leaves"]))
        shared = np.full((len(rows), most), -1, np.int64)
        for i, own in enumerate(rows["leaves"]):
            earlier = own[own < leaf]
            shared[i, :len(earlier)] = earlier
        first = np.ones(len(a), bool)
        for start in range(0, len(a), LINK_SLICE):
            some = slice(start, start + LINK_SLICE)
            theirs = shared[b[some]]
            for k in range(most):
                one = shared[a[some], k]
                first[some] &= ~((one[:, None] == theirs).any(axis=1) & (one >= 0))
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        some, tree = np.flatnonzero(links), spanning_links(rep[a], rep[b])
        return pd.DataFrame({"a": np.concatenate([rep[some], rep[a[tree]]]),
                             "b": np.concatenate([rep[some], rep[b[tree]]]),
                             "links": np.concatenate([links[some], np.zeros(len(tree))]).astype(np.int64)})

    found = stash(tasks.groupBy("leaf", "low", "high").applyInPandas(compare, "a bigint, b bigint, links bigint"), "vector-links")
    groups = connected_components(found.where("a <> b").select("a", "b"), stash)
    counts = found.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    named = distinct.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    return vectors.join(named, "vector").select("vec_id", "n_links", "component_id")
