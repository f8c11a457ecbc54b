"""Corpus jobs over a folder of tables. Each takes (spark, folder) and returns its result for every row.

Models learn from a part of the rows, told apart by a hash of their id. ``held_out`` marks the rest, on which their
accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.llm import (best_fit_packing, decontamination, embedding_dedup, html_content, language_id, merge_dropout, quality,
                          simhash, token_alignment, toxicity, training_order, url_filter, whitening)
from timebill.llm.byte_tokens import RankVocabulary
from timebill.llm.texts import bucket_of
from timebill.session import Stash

URL_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]
PIECE_MODEL, BYTE_MODEL, WORD_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which the variable TOKENIZER_DIR names by default. Every machine needs a copy."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_vocabulary(folder: str | None = None) -> merge_dropout.PieceVocabulary:
    """The SentencePiece vocabulary in ``folder``, as ``tokenizer_file`` finds it."""
    return merge_dropout.PieceVocabulary.load(tokenizer_file(PIECE_MODEL, folder))


def outside_fold(folds: int, fold: int):
    return lambda key: F.coalesce(bucket_of(key, folds) != fold, F.lit(False))


def _held_out(folds: int, fold: int):
    return F.coalesce(bucket_of("doc_id", folds) == fold, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it is too uncertain to keep."""
    docs = table(spark, folder, "documents")
    model = language_id.fit_language_id(docs, outside_fold(5, 0))
    return language_id.predict_language(docs, model).select("doc_id", _held_out(5, 0), "lang_pred", "score", "rejected")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or through the pages it redirects to."""
    pages = table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.declared_links(pages), Stash(spark, "url-filter"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document under merge-dropout, with a round-trip check."""
    encoded = merge_dropout.encode_texts(table(spark, folder, "documents"), piece_vocabulary())
    return encoded.select("doc_id", "ids", "n_tokens", "lossless")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"), outside_fold(3, 1))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document come from benchmark passages, and from how many items."""
    found = decontamination.find_test_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), Stash(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of token ids in a seeded random order, packed in shards."""
    vocabulary = RankVocabulary(tokenizer_file(RANKS))
    return training_order.training_shards(table(spark, folder, "documents"), Stash(spark, "training-order"), vocabulary.end_id,
                                          vocabulary.fill_id, encoder=vocabulary.encoder)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = table(spark, folder, "pages")
    found = html_content.extract_content(pages, html_content.learn_content_weights(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal vectors that each vector belongs to."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"), Stash(spark, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), outside_fold(4, 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(4, 2), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align on every document."""
    found = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_MODEL), tokenizer_file(PIECE_MODEL),
                                         Stash(spark, "token-alignment"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of greatest variance, decorrelated and of unit variance."""
    found = whitening.whiten(table(spark, folder, "embeddings"), Stash(spark, "whitening"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of every piece."""
    packed = best_fit_packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_MODEL), Stash(spark, "packing"))
    return packed.drop("tokens")
