"""Rows, characters and pages that must not get lost: repeated ids, NUL characters, telling class names, missing labels."""

import time

import pytest

import corpus_pipeline
from timebill.llm import jobs
from timebill.llm.decontamination import drop_contaminated, find_test_passages
from timebill.llm.embedding_dedup import near_vectors
from timebill.llm.html_content import ContentWeights, pieces_of
from timebill.llm.merge_dropout import encode_texts
from timebill.session import Stash

PASSAGES = [" ".join(f"item{i}word{k}" for k in range(14)) for i in range(4)]


def test_nul_characters_come_back(spark):
    # Texts made up for the test.
    texts = ["a\x00b", "\x00", "word\x00", "\x00\x00 word \x00x", "plain"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for dropout in (0, 0.3):
        found = encode_texts(docs, jobs.piece_vocabulary(), dropout).collect()
        assert all(r.lossless and r.decoded == texts[r.doc_id] for r in found) and len(found) == len(texts)


def test_blocks_of_windows_keep_rows_with_equal_ids(spark):
    benchmark = spark.createDataFrame([(f"i{i}", text) for i, text in enumerate(PASSAGES)], "item_id string, text string")
    rows = [(1, f"so {PASSAGES[0]} and {PASSAGES[3]}"), (1, "clean words"), (1, "clean words"), (None, PASSAGES[1]), (None, None), (2, PASSAGES[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, blocks = (sorted(map(tuple, find_test_passages(docs, benchmark, size).collect()), key=repr) for size in (1000, 3))
    assert whole == blocks and len(whole) == len(rows)
    assert (1, 30, 28, ["i0", "i3"], True) in whole
    assert sorted(map(tuple, drop_contaminated(docs, benchmark, 3).collect()), key=repr) == [(1, "clean words"), (1, "clean words"), (None, None)]


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, float(i % 2), 0.0]) for i in range(20)] + [(100 + i, [1.0, float(i % 2)]) for i in range(4)] + [(200, [5.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), Stash(spark, "test-lengths")).collect()}
    assert found[2] == (9, 0) and found[3] == (9, 1)
    assert (found[102], found[103], found[200]) == ((1, 100), (1, 101), (0, 200))


STORY = "<p>" + "The court heard the case today and the judge will decide soon. " * 5 + "</p>"


@pytest.mark.parametrize("frame", [
    '<div class="wrapper no-sidebar">{}</div>', '<div class="wrapper no-sidebar"><article>{}</article></div>', '<section id="has-comments"><main>{}</main></section>',
    '<div class="layout-sidebar"><div class="social-page">{}</div></div>'])
def test_names_of_wrappers_hide_nothing(frame):
    inner = STORY + '<div class="ad">Buy now</div>' + STORY
    text = ContentWeights().extract(f"<html><body><nav>Home</nav>{frame.format(inner)}</body></html>")
    assert text.count("The court heard") == 10 and "Buy" not in text and "Home" not in text


def test_long_comments_stay_aside():
    remarks = "<p>I think so too, and my neighbour does as well.</p>" * 50
    assert "neighbour" not in ContentWeights().extract(f'<div>{STORY}</div><div class="comments">{remarks}</div>')


def test_unclosed_tags_take_linear_time():
    for tag in ("<b>x ", "<div>x ", "<i>x</b> ", '<div class="ad">x '):
        start = time.process_time()
        assert len(pieces_of(tag * 100_000)) >= 100_000
        assert time.process_time() - start < 20


def folder_of(spark, path, docs, labels, benchmark):
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_clean_documents(spark, tmp_path, labelled):
    texts = {1: "The judge will hear the case on Monday, and both sides agree.", 2: None, 3: "", 4: f"Note: {PASSAGES[0]}", 5: " ".join(f"copy{k} text" for k in range(200)),
             6: " ".join(f"copy{k} text" for k in range(200))}
    docs = spark.createDataFrame([(i, text, None, "s", 0, "clash") for i, text in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
    labels = spark.createDataFrame([(1, 1, 0)] if labelled else [], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([("i", PASSAGES[0])], "item_id string, text string")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder_of(spark, tmp_path, docs, labels, benchmark)).collect()}
    assert set(found) == {1, 2, 5}  # without languages nothing is rejected; empty texts are copies of each other
    assert all(r.lossless for r in found.values())


def test_pipeline_over_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    folder = folder_of(spark, tmp_path, docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"),
                       spark.createDataFrame([], "item_id string, text string"))
    assert corpus_pipeline.run(spark, folder).count() == 0
