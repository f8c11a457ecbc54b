"""Text quality: a linear support vector machine over byte n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.labelled import GramSpace, TextClassifier, fit_classifier, labelled_sample
from timebill.llm.texts import DOUBLE, map_texts

#: Quality shows in symbols, case and layout, so the n-grams see the bytes as they are.
QUALITY_GRAMS = GramSpace(sizes=(1, 2, 3))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Callable[[str], object] = lambda key: F.lit(True),
                max_rows: int = 6000, space: GramSpace = QUALITY_GRAMS) -> TextClassifier:
    """Learn ``labels.quality`` from at most about ``max_rows`` texts whose doc_id ``learn_from`` accepts."""
    texts, known = labelled_sample(docs, labels, "quality", learn_from, space, max_rows)
    return fit_classifier(texts, known, space, smoothing=1.0, cost=3.0)


def score_quality(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; a null text scores as an empty one."""
    def make():
        score = model.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, ["doc_id"], "text", make, {"score": DOUBLE})
