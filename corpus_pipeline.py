"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet and read again
as the next stage's docs. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timebill.llm import decontamination, jobs, language_id, merge_dropout, simhash, toxicity
from timebill.session import Stash


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a letter or in no language of the corpus go."""
    return language_id.drop_unknown_languages(docs, language_id.fit_language_id(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, jobs.table(spark, folder, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return simhash.keep_one_of_each(docs, Stash(spark, "pipeline-simhash"))


def without_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document left as piece ids, with a round-trip check."""
    encoded = merge_dropout.encode_texts(docs, jobs.piece_vocabulary())
    return encoded.select("doc_id", "ids", "n_tokens", "lossless")


STAGES = [
    ("language_id", known_languages),
    ("toxicity", not_toxic),
    ("near_copies", without_near_copies),
    ("test_passages", without_test_passages),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    stash, docs = Stash(spark, "pipeline"), jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, folder), name)
    return docs
