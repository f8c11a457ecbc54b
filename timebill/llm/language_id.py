"""Language identification: averaged hashed subword embeddings under a linear softmax.

Every subword (a run of 2 to 4 bytes inside a blank-padded word) has a small vector
in a hashed table. A text is the mean of its subwords' vectors, and a softmax layer
turns it into languages. Both are trained together by stochastic gradient descent in
numpy. A temperature fitted on texts that training did not see makes the softmax a
probability, and texts whose best language stays under ``min_confidence`` are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.grams import gram_slots, word_bytes
from timebill.llm.texts import BINARY, BOOL, DOUBLE, STRING, keep_texts, map_texts, thinned

UNKNOWN = "und"
SUBWORD_SIZES, SUBWORD_BITS = (2, 3, 4), 16
LETTER = regex.compile(r"\p{L}")


def subword_counts(text: str) -> np.ndarray:
    """How often each slot of the subword table occurs in the text."""
    parts, counts = [], np.zeros(1 << SUBWORD_BITS, np.float32)
    for slots in gram_slots(word_bytes(text), SUBWORD_SIZES, SUBWORD_BITS):
        parts.append(slots)
        if len(parts) == len(SUBWORD_SIZES):
            counts += np.bincount(np.concatenate(parts), minlength=1 << SUBWORD_BITS)
            parts = []
    return counts + np.bincount(np.concatenate(parts), minlength=1 << SUBWORD_BITS) if parts else counts


@dataclass
class LanguageModel:
    """``table`` holds each subword's share in the logit of each language."""

    languages: list[str]
    table: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.5

    def guesser(self) -> Callable[[str | None], tuple[str, float, bool]]:
        """Function from a text to (language, probability, rejected)."""
        def guess(text: str | None) -> tuple[str, float, bool]:
            if not text or not self.languages or not LETTER.search(text):
                return UNKNOWN, 0.0, True
            counts = subword_counts(text)
            logits = (counts @ self.table).astype(np.float64) / counts.sum(dtype=np.float64)
            chances = softmax(logits / self.temperature)
            best = int(chances.argmax())
            return self.languages[best], float(chances[best]), bool(chances[best] < self.min_confidence)

        return guess


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_softmax(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, width: int = 16,
                  rate: float = 1.0, epochs: int = 6, seed: int = 3) -> np.ndarray:
    """Subword vectors times softmax weights, trained one text at a time. Texts are (slots, shares) pairs."""
    random = np.random.default_rng(seed)
    vectors = np.zeros((1 << SUBWORD_BITS, width), np.float32)
    weights = random.normal(0, 1, (width, languages)).astype(np.float32)
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            slots, shares = texts[i]
            mean = shares @ vectors[slots]
            error = softmax(mean @ weights)
            error[labels[i]] -= 1
            pace = np.float32(rate * (1 - done / steps))
            back = weights @ error
            weights -= pace * np.float32(0.1) * np.outer(mean, error)
            # A mean over many subwords moves each of them little, so the table learns faster than the layer above.
            vectors[slots] -= pace * 20 * np.outer(shares, back)
            done += 1
    return vectors @ weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray, doubt: float = 0.01) -> float:
    """The softmax temperature under which unseen texts' true languages are likeliest.

    ``doubt`` is the share of labels taken to be wrong, so that a spotless sample does not give blind certainty.
    """
    choices = np.geomspace(0.05, 20, 60)
    logs = [np.log(softmax(logits / t) + 1e-12) for t in choices]
    losses = [-((1 - doubt) * x[np.arange(len(labels)), labels] + doubt * x.mean(axis=1)).mean() for x in logs]
    return float(choices[int(np.argmin(losses))])


def fit_language_id(docs: DataFrame, learn_from: Callable[[str], object] = lambda key: F.lit(True),
                    max_rows_per_language: int = 1000, min_confidence: float = 0.5) -> LanguageModel:
    """Learn from the texts whose doc_id ``learn_from`` accepts, about ``max_rows_per_language`` of each language.

    Rows with a null text or lang teach nothing. Without any usable row the model knows no language and
    rejects everything.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & learn_from("doc_id"))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << SUBWORD_BITS, 0), np.float32), 1.0, min_confidence)
    picked = None
    for lang, rows in sorted(sizes.items()):
        mine = F.col("lang") == lang
        if rows > max_rows_per_language:
            mine &= F.pmod(F.xxhash64(F.lit(11), F.col("doc_id")), F.lit(1 << 30)) < int(
                (1 << 30) * max_rows_per_language / rows)
        picked = mine if picked is None else picked | mine

    def make():
        def read(text: str) -> tuple[bytes, bytes]:
            counts = subword_counts(text)
            slots = np.flatnonzero(counts).astype(np.int32)
            return slots.tobytes(), (counts[slots] / counts.sum()).tobytes()
        return read

    rows = map_texts(known.where(picked & F.col("text").isNotNull()), ["doc_id", "lang"], "text", make,
                     {"slots": BINARY, "shares": BINARY}).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable").tolist()  # a sorted table would be a second copy
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << SUBWORD_BITS, 0), np.float32), 1.0, min_confidence)
    texts = [(np.frombuffer(rows["slots"][i].as_buffer(), np.int32), np.frombuffer(rows["shares"][i].as_buffer(), np.float32))
             for i in order]
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()])[order]
    unseen = np.random.default_rng(9).random(len(texts)) < 0.15
    seen = np.flatnonzero(~unseen)
    table = train_softmax([texts[i] for i in seen], labels[seen], len(languages))
    temperature = 1.0
    if unseen.any():
        logits = np.stack([texts[i][1] @ table[texts[i][0]] for i in np.flatnonzero(unseen)])
        temperature = fit_temperature(logits, labels[unseen])
    return LanguageModel(languages, table, temperature, min_confidence)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every whole text.

    lang_pred is ``und``, with score 0, if the text is null or has no letter.
    Other texts keep their likeliest language even when they are rejected.
    """
    return map_texts(docs, ["doc_id"], "text", model.guesser,
                     {"lang_pred": STRING, "score": DOUBLE, "rejected": BOOL})


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model recognises, with all their columns.

    A model that learned no language can't tell, so all documents stay.
    """
    if not model.languages:
        return docs

    def make():
        guess = model.guesser()
        return lambda text: not guess(text)[2]

    return keep_texts(docs, "text", make)
