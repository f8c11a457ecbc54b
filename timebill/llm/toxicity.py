"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.labelled import GramSpace, TextClassifier, fit_classifier, labelled_sample
from timebill.llm.texts import DOUBLE, keep_texts, map_texts

#: Insults are words, so case and punctuation are dropped and n-grams are long enough to hold the stem of one.
TOXIC_GRAMS = GramSpace(sizes=(7,), bits=20, words_only=True)
TOXIC_FROM = 0.3


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Callable[[str], object] = lambda key: F.lit(True),
                 max_rows: int = 6000, space: GramSpace = TOXIC_GRAMS) -> TextClassifier:
    """Learn ``labels.toxic`` from at most about ``max_rows`` texts whose doc_id ``learn_from`` accepts."""
    texts, known = labelled_sample(docs, labels, "toxic", learn_from, space, max_rows)
    return fit_classifier(texts, known, space, smoothing=10.0, cost=1.0)


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text; a null text scores as an empty one."""
    def make():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, ["doc_id"], "text", make, {"score": DOUBLE})


def drop_toxic(docs: DataFrame, model: TextClassifier, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, with all their columns. Null and empty texts have no
    insult and stay. If the model saw only one kind of label, or none, it can't tell and all documents stay."""
    if not model.informed:
        return docs

    def make():
        score = model.scorer()
        return lambda text: not text or score(text) < toxic_from

    return keep_texts(docs, "text", make)
