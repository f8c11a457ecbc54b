"""Linear text classifiers over n-gram indicators scaled by naive Bayes log-count ratios.

A text becomes the set of its hashed n-grams. Each n-gram counts as the log
of how much likelier it is in texts of label 1 than in texts of label 0, and the
resulting vector has length 1. Dual coordinate descent on the hinge loss finds the weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.grams import DistinctSlots, word_characters
from timebill.llm.texts import BINARY, map_texts, thinned


@dataclass(frozen=True)
class GramSpace:
    """Which n-grams a classifier sees. ``words_only`` drops case and punctuation, and n-grams are then of
    characters instead of bytes."""

    sizes: tuple[int, ...]
    bits: int = 18
    words_only: bool = False

    def reader(self) -> Callable[[str | None], np.ndarray]:
        distinct = DistinctSlots(self.sizes, self.bits)

        def read(text: str | None) -> np.ndarray:
            data = word_characters(text or "") if self.words_only else (text or "").encode("utf-8", "replace")
            return distinct(data)

        return read


@dataclass
class TextClassifier:
    """score = 1 / (1 + exp(-(slope * margin + offset))), with margin = weights . unit vector + bias."""

    space: GramSpace
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    #: False if the sample lacked one of the labels, so that the score says nothing about a text.
    informed: bool = True

    def scorer(self) -> Callable[[str | None], float]:
        read = self.space.reader()
        scaled = self.ratios * self.weights

        def score(text: str | None) -> float:
            slots = read(text)
            length = float(np.sqrt(np.square(self.ratios[slots]).sum(dtype=np.float64))) or 1.0
            margin = float(scaled[slots].sum(dtype=np.float64)) / length + self.bias
            return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))

        return score


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Callable[[str], object],
                    space: GramSpace, max_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """N-gram slots and labels of at most about ``max_rows`` labelled texts.

    Only these few label rows are broadcast, and no text leaves its executor.
    Rows with a null label, id or text are left out, repeated label rows count once.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("_label")).where(
        F.col("doc_id").isNotNull() & F.col("_label").isin(0, 1) & learn_from("doc_id"))
    few = thinned(known, "doc_id", max_rows, known.count()).distinct()
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(few), "doc_id")

    def make():
        read = space.reader()
        return lambda text: (read(text).tobytes(),)

    rows = map_texts(texts, ["doc_id", "_label"], "text", make, {"slots": BINARY}).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")  # a sorted table would be a second copy
    return ([np.frombuffer(rows["slots"][i].as_buffer(), np.int32) for i in order.tolist()],
            rows["_label"].to_numpy().astype(np.float64)[order])


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray, slots: int, smoothing: float) -> np.ndarray:
    """log of (share of n-gram f among label-1 indicators) / (its share among label-0 indicators).

    Every n-gram gets 2 * ``smoothing`` more texts, split between the labels as the sample is, so that n-grams seen
    too rarely to tell stay near zero even if one label is rare.
    """
    counts = np.zeros((2, slots))
    for text, label in zip(texts, labels, strict=True):
        counts[int(label), text] += 1
    counts += 2 * smoothing * np.array([[1 - labels.mean()], [labels.mean()]])
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def unit_vectors(texts: list[np.ndarray], ratios: np.ndarray) -> list[np.ndarray]:
    scaled = [ratios[text] for text in texts]
    return [v / (np.sqrt(np.square(v).sum()) or 1) for v in scaled]


def constant_classifier(space: GramSpace, labels: np.ndarray) -> TextClassifier:
    """For samples that lack one of the labels: every text gets the smoothed share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    nothing = np.zeros(1 << space.bits, np.float32)
    return TextClassifier(space, nothing, nothing, float(np.log(share / (1 - share))), informed=False)


def hinge_weights(texts: list[np.ndarray], vectors: list[np.ndarray], labels: np.ndarray, slots: int,
                  cost: float, epochs: int = 8, seed: int = 1) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + cost * sum of hinge losses, one dual variable at a time."""
    weights, bias = np.zeros(slots, np.float32), 0.0
    signs, dual = np.where(labels == 1, 1.0, -1.0), np.zeros(len(labels))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            text, vector = texts[i], vectors[i]
            slope = signs[i] * (float(weights[text] @ vector) + bias) - 1
            # The vector and the bias input both have length 1, so the curvature is 2.
            moved = min(max(dual[i] - slope / 2, 0.0), cost)
            step = (moved - dual[i]) * signs[i]
            if step:
                dual[i] = moved
                weights[text] += np.float32(step) * vector
                bias += step
    return weights, bias


def logistic_curve(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on smoothed targets."""
    positive = labels.sum()
    targets = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    inputs, found = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (chance - targets) + 1e-3 * (found - [1.0, 0.0])
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found = found - step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return float(max(found[0], 1e-3)), float(found[1])


def fit_classifier(texts: list[np.ndarray], labels: np.ndarray, space: GramSpace, smoothing: float,
                   cost: float) -> TextClassifier:
    """A hinge-loss model whose margins become probabilities by a curve fitted on texts that the descent has not seen."""
    if len(set(labels)) < 2:
        return constant_classifier(space, labels)
    ratios = log_count_ratios(texts, labels, 1 << space.bits, smoothing)
    vectors = unit_vectors(texts, ratios)
    unseen = np.random.default_rng(5).random(len(texts)) < 0.2
    seen, slope, offset = np.flatnonzero(~unseen), 1.0, 0.0
    if unseen.any() and len(set(labels[seen])) == 2:
        weights, bias = hinge_weights([texts[i] for i in seen], [vectors[i] for i in seen], labels[seen], len(ratios), cost)
        margins = np.array([float(weights[texts[i]] @ vectors[i]) + bias for i in np.flatnonzero(unseen)])
        slope, offset = logistic_curve(margins, labels[unseen])
    weights, bias = hinge_weights(texts, vectors, labels, len(ratios), cost)
    return TextClassifier(space, ratios, weights, bias, slope, offset)
