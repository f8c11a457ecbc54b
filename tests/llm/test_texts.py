"""Classifiers, test passages, piece ids, training order and page text over small rows."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from timebill.llm import jobs
from timebill.llm.byte_tokens import RankVocabulary
from timebill.llm.decontamination import drop_contaminated, find_test_passages, remove_passages
from timebill.llm.html_content import ContentWeights, extract_content, learn_content_weights
from timebill.llm.language_id import drop_unknown_languages, fit_language_id, predict_language
from timebill.llm.merge_dropout import encode_texts, keyed_hash
from timebill.llm.quality import fit_quality, score_quality
from timebill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from timebill.llm.training_order import feistel_slots, read_sequences, training_shards
from timebill.session import Stash

ODD_TEXTS = [None, "", " ", "\n\n", "a", "▁ ▁▁x", "\x00\t", "日本語 😀 tekst", "word " * 30_000, "x" * 50_000]


@pytest.fixture
def odd(spark):
    """Odd texts under names that results use too, with a repeated row and a missing id."""
    rows = [(i, text, None, "x", 1.5) for i, text in enumerate(ODD_TEXTS)] + [(4, "a", None, "x", 1.5), (None, "b", None, "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, rejected string, score double")


@pytest.fixture(scope="module")
def pieces():
    return jobs.piece_vocabulary()


def test_language_accuracy_on_held_out_texts(spark, sf_mid):
    found = jobs.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, rejected = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and rejected < 0.005


def test_language_of_odd_texts(spark, odd, sf_small):
    model = fit_language_id(spark.read.parquet(f"{sf_small}/documents.parquet"))
    found = predict_language(odd, model).collect()
    assert len(found) == odd.count()
    unknown = {r.doc_id for r in found if r.lang_pred == "und"}
    assert unknown == {0, 1, 2, 3, 6} and all(0 <= r.score <= 1 for r in found)
    kept = drop_unknown_languages(odd, model)
    assert kept.columns == odd.columns and not unknown & {r.doc_id for r in kept.collect()}
    nothing = fit_language_id(odd)
    assert {r.lang_pred for r in predict_language(odd, nothing).collect()} == {"und"}
    assert predict_language(odd.limit(0), model).count() == 0


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.document_quality, "quality", 0.93), (jobs.document_toxicity, "toxic", 0.93)])
def test_classifier_accuracy_on_held_out_texts(spark, sf_mid, job, label, least):
    found = job(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_classifiers_take_odd_texts_and_labels(spark, odd, sf_small, fit, score):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    for model in (fit(docs, labels), fit(docs, labels.limit(0)), fit(odd, labels)):
        found = score(odd, model).collect()
        assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)


def test_toxic_texts_go_and_clean_ones_stay(spark):
    # The insults and the texts are made up for the test.
    clean = "the council met on day {} to talk about the new road and its cost"
    rows = [(i, clean.format(i) + (" you worthless clown" if i % 4 == 0 else ""), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    kept = drop_toxic(docs, fit_toxicity(docs, labels, lambda key: F.col(key) < 200))
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [i for i in range(400) if i % 4]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_test_passages_match_brute_force(spark):
    names = [f"wörd{i}" if i % 3 else f"W{i}" for i in range(60)]
    items = [("a", " ".join(names[:14])), ("b", ", ".join(names[20:23])), ("b10", "..."), ("c", None), (None, " ".join(names[30:40])),
             ("d", " ".join(names[5:25])), ("a", " ".join(names[:14]))]
    texts = [" ".join(names), "x " + "-".join(names[2:13]) + " y", " ".join(names[20:23] * 3), names[20], None, "", "!!",
             " ".join(names[0:9]), ("q " * 300_000) + " ".join(names[20:23])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = []
    for item, text in items:
        words = plain_words(text)
        windows += [(item, words[i:i + 10]) for i in range(max(1, len(words) - 9)) if words]
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = plain_words(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1) if len(words) < 1000 else [len(words) - len(window)]:
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {item} - {None}
        want[i] = (len(words), len(hit), sorted(found), bool(hit))
    for block in (500_000, 7):
        found = find_test_passages(docs, benchmark, block)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == want
        assert {r.doc_id for r in drop_contaminated(docs, benchmark, block).collect()} == {i for i, w in want.items() if not w[3]}
    cleaned = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert cleaned[1] == "x  y" and cleaned[3] == texts[3] and cleaned[4] is None and cleaned[6] == "!!"
    assert not find_test_passages(docs, benchmark.limit(0)).where("contaminated").count()
    assert find_test_passages(docs.limit(0), benchmark).count() == 0


def test_pieces_decode_to_every_text(spark, odd, pieces):
    found = encode_texts(odd, pieces, dropout=0.3, seed=1).collect()
    assert len(found) == odd.count() and all(r.lossless for r in found)
    assert {r.doc_id: r.decoded for r in found if r.doc_id is not None} == dict(enumerate(ODD_TEXTS))
    assert encode_texts(odd.limit(0), pieces).count() == 0


def test_pieces_without_dropout_are_the_vocabulary_s_own(spark, sf_small, pieces):
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("text is not null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    plain = {r.doc_id: r.ids for r in encode_texts(docs, pieces, dropout=0).collect()}
    assert plain == {i: own.encode(text) for i, text in texts.items()}
    one, again, other = ({r.doc_id: r.ids for r in encode_texts(docs, pieces, 0.2, seed).collect()} for seed in (1, 1, 2))
    assert one == again != other and sum(map(len, one.values())) > sum(map(len, plain.values()))


def test_words_encoded_together_equal_words_encoded_alone(pieces):
    words = ["▁tokenization", "ing", "▁", "▁▁▁▁", "Straße", "▁supercalifragilistic", "a" * 32, "é", "▁the", "日本"] * 3
    keys = [keyed_hash(9, i) for i in range(len(words))]
    for dropout in (0, 0.3):
        together = [np.frombuffer(ids, np.int32).tolist() for ids in pieces.encode_words(words, dropout, keys)]
        assert together == [pieces.encode_word(word, dropout, key) for word, key in zip(words, keys, strict=True)]


def test_every_occurrence_of_a_word_is_segmented_anew(pieces):
    encode = pieces.encoder(0.3, seed=1)
    within = encode(["internationalization " * 500], [7])[0]
    blank = pieces.encode_word("▁", 0, 0)[0]
    starts = np.flatnonzero([pieces.pieces[i].startswith("▁") for i in within])
    assert within[-1] == blank and len({tuple(ids) for ids in np.split(within, starts)}) > 50
    assert len({tuple(ids) for ids in encode(["internationalization"] * 500, list(range(500)))}) > 50


def test_remembered_words_equal_words_encoded_alone(pieces):
    words = ["▁tokenization", "▁the", "▁", "▁▁▁▁", "Straße", "▁supercalifragilistic", "a" * 40, "日本", "▁in"] * 300
    keys = np.array([keyed_hash(9, i) for i in range(len(words))], np.uint64)
    for dropout in (0, 0.1, 0.5):
        spell = pieces.speller(dropout)
        for _ in range(2):
            found = [np.frombuffer(ids, np.int32).tolist() for ids in spell(words, keys)]
            assert found == [pieces.encode_word(word, dropout, key) for word, key in zip(words, keys.tolist(), strict=True)]


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(total):
    slots = feistel_slots(np.arange(total), total, 3)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 64 or slots.tolist() != feistel_slots(np.arange(total), total, 4).tolist()


@pytest.mark.parametrize("size", [2, 4])
def test_shards_hold_every_text_and_resume_anywhere(spark, odd, pieces, tmp_path, size):
    end, fill, stride = pieces.end_id, pieces.fill_id, 64 * size
    encoded = encode_texts(odd, pieces, dropout=0)
    shards = training_shards(encoded, Stash(spark, "llm-tests"), end, fill, size, key=5, length=64, per_shard=100)
    shards.write.parquet(str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard").collect()
    assert all(len(r.data) == r.n_sequences * stride and r.first_slot == r.shard * 100 for r in rows)
    assert all(r.n_sequences == 100 for r in rows[:-1])
    held = {}
    for r in rows:
        for i, place in enumerate(zip(r.doc_ids, r.pieces, strict=True)):
            held[place] = bytes(r.data[stride * i:stride * (i + 1)])
    texts = {}
    for (doc, _), data in sorted(held.items(), key=lambda x: (x[0][0] is None, x[0])):
        texts[doc] = texts.get(doc, b"") + data
    want = {i: text for i, text in enumerate(ODD_TEXTS) if text is not None} | {None: "b"}
    ids = {doc: np.trim_zeros(np.frombuffer(data, f"<u{size}").astype(int) - fill, "b") + fill for doc, data in texts.items()}
    assert {doc: pieces.decode(found[:-1]) for doc, found in ids.items()} == want
    assert all(found[-1] == end for found in ids.values()) and max(found.max() for found in ids.values()) > 255
    everything = b"".join(bytes(r.data) for r in rows)
    part = read_sequences(spark, str(tmp_path / "shards"), 150, 120, 64, 100, size).orderBy("slot").collect()
    assert [r.slot for r in part] == list(range(150, 270))
    assert b"".join(bytes(r.tokens) for r in part) == everything[150 * stride:270 * stride]
    assert training_shards(encoded.limit(0), Stash(spark, "llm-tests"), end, fill).count() == 0


def test_shards_of_texts_that_are_encoded_on_the_way(spark, odd):
    vocabulary = RankVocabulary(jobs.tokenizer_file(jobs.RANKS))
    shards = training_shards(odd, Stash(spark, "llm-tests"), vocabulary.end_id, vocabulary.fill_id, length=64, encoder=vocabulary.encoder)
    held = {}
    for r in shards.collect():
        for i, place in enumerate(zip(r.doc_ids, r.pieces, strict=True)):
            held[place] = np.frombuffer(r.data, "<u2")[64 * i:64 * (i + 1)].tolist()
    texts = {}
    for (doc, _), ids in sorted(held.items(), key=lambda x: (x[0][0] is None, x[0])):
        texts[doc] = texts.get(doc, []) + ids
    ends = {doc: ids.index(vocabulary.end_id) for doc, ids in texts.items()}
    assert all(set(ids[ends[doc] + 1:]) <= {vocabulary.fill_id} for doc, ids in texts.items())
    want = {i: text for i, text in enumerate(ODD_TEXTS) if text is not None} | {None: "b"}
    assert {doc: vocabulary.decode(ids[:ends[doc]]) for doc, ids in texts.items()} == want


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 1_200_000 + "x", "<|endoftext|> a\x00", "ab" * 300_000])
def test_long_and_odd_texts_come_back_from_their_ids(text):
    vocabulary = RankVocabulary(jobs.tokenizer_file(jobs.RANKS))
    assert vocabulary.decode(vocabulary.encoder()(text)) == text


# Made-up pages: the first kind marks its article, the second does not.
MARKED = """<!DOCTYPE html><html><head><title>T {0}</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav><div class="ad">Buy it now {0}</div>
<article><h1>Title {0}</h1><p>First &lt;text&gt; of <b>pa</b>ge&nbsp;{0},
 with words.<p>Second &amp; last one.<div class="comments"><p>Nice, I like it</p></div></article><footer>&copy; us</footer></body></html>"""
PLAIN = """<body><header>Site</header><div id=top-menu><a>One</a> <a>Two</a></div><h1>Big &#8364; news</h1><p>Some words stand
here.</p><aside>See also</aside><form>Your name</form><p>And more of them there.</p><div class='cookie-notice'><p>We use them</p></div>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"http://a/{i}", MARKED.format(i), "x") for i in range(20)] + [
        (100, "b", PLAIN, "x"), (101, "c", None, "x"), (102, "d", "", "x"), (103, None, "just text < more", "x"), (104, "e", "<div" * 500, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_content(pages, learn_content_weights(pages)).collect()}
    for i in range(20):
        assert found[i] == f"Title {i}\nFirst <text> of page {i}, with words.\nSecond & last one."
    assert found[100] == "Big € news\nSome words stand here.\nAnd more of them there."
    assert [found[i] for i in (101, 102, 103, 104)] == ["", "", "just text < more", ""]
    assert ContentWeights().extract(PLAIN) and learn_content_weights(pages.limit(0)).scores == {}


@pytest.mark.parametrize("tag", ["html", "body", "main", "article"])
def test_names_of_elements_around_the_main_text_hide_nothing(tag):
    # A made-up page.
    page = "<html><body><main><article><p>Some words stand here.</p><div class='sidebar'>See also</div></article></main></body></html>"
    for name in ('class="home no-sidebar has-comments"', "id=navigation", "role='banner'"):
        assert ContentWeights().extract(page.replace(f"<{tag}>", f"<{tag} {name}>")) == "Some words stand here."
