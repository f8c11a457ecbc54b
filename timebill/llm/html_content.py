"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a row of words and tags. Words score above zero, the more the likelier their surroundings hold main text;
tags score below zero, the more the likelier they stand outside of it. One scan finds the contiguous run with the
greatest sum. The weights come from pages whose authors marked the main text with an ``article`` or ``main`` element.
Inside the run, elements that never hold main text (adverts, forms, comments and the like) are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.texts import STRING, map_texts, thinned

#: Elements whose content is not text.
UNSHOWN = "script|style|template|noscript|textarea|iframe|svg|xmp|noembed|noframes"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<unshown>{UNSHOWN})\b[^>]*>.*?(?:</(?P=unshown)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"""|(?P<text>[^<]+|<)""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that run within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open one of these ends when another of its kind begins, or with the element around it.
LOOSE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split()) | INLINE
MAIN = frozenset(("article", "main"))
#: Elements, and words in class, id or role names, that mark menus, notices, adverts, forms and reader comments.
ASIDE_TAGS = frozenset("head nav aside footer form button select dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies footer menu nav navbar navigation newsletter notice popup promo related share "
                        "sharing sidebar social sponsor sponsored subscribe".split())
#: Elements around the main text. Their names tell of the page as a whole, such as that it has no sidebar.
FRAMES = frozenset(("html", "body")) | MAIN


#: Names of reader comments. They stay aside however long they are.
COMMENT_NAMES = frozenset(("comment", "comments"))


@dataclass(slots=True)
class Piece:
    """A tag, or a run of text with its surroundings. ``main`` tells whether the author marked it as main text."""

    kind: str
    text: str | None
    aside: bool
    main: bool
    block: int
    #: The innermost element around it whose name speaks of an aside, by number.
    named: int = -1


@dataclass(slots=True)
class Open:
    """An element that has begun: its tag, what it makes of its content, and the tag that stands for its surroundings."""

    tag: str
    aside: bool
    main: bool
    named: int
    around: str


@dataclass(slots=True)
class Named:
    """An element whose name speaks of an aside. ``outer`` is the next such element around it."""

    outer: int
    comments: bool
    holds_main: bool = False
    words: int = 0


def pieces_of(page: str) -> list[Piece]:
    """The tags and texts of a page in order. Unclosed elements end with the element around them.

    Names such as "sidebar" put an element aside, unless they tell of the page around the main text: the element holds
    the first marked main text or, on pages without one, most of the words.
    """
    pieces, named = _read_pieces(page)
    words = sum(len(piece.text.split()) for piece in pieces if piece.text is not None and not piece.aside)
    for piece in pieces:
        if piece.named >= 0 and piece.text is not None and not piece.aside:
            named[piece.named].words += len(piece.text.split())
    for element in reversed(named):  # inner elements come after those around them
        if element.outer >= 0:
            named[element.outer].words += element.words
    marked, asides = any(piece.main for piece in pieces), []
    for element in named:
        frame = element.holds_main or not marked and not element.comments and 2 * element.words > words
        asides.append(not frame or element.outer >= 0 and asides[element.outer])
    for piece in pieces:
        piece.aside = piece.aside or piece.named >= 0 and asides[piece.named]
    return pieces


def _read_pieces(page: str) -> tuple[list[Piece], list[Named]]:
    pieces: list[Piece] = []
    named: list[Named] = []
    outside = Open("", False, False, -1, "")
    open_tags, count, block, met_main = [outside], Counter(), 0, False
    for found in TOKEN.finditer(page):
        text, tag, top = found["text"], found["tag"], open_tags[-1]
        if text is not None:
            pieces.append(Piece(f"in {top.around}", html.unescape(text), top.aside, top.main, block, top.named))
        elif tag is not None:
            tag = tag.lower()
            if tag == "br":
                pieces.append(Piece("br", " ", top.aside, top.main, block, top.named))
                continue
            block += tag not in INLINE
            if found["end"]:
                if count[tag]:
                    while (ended := open_tags.pop().tag) != tag:
                        count[ended] -= 1
                    count[tag] -= 1
            elif tag not in VOID:
                while tag not in INLINE and top.tag in LOOSE and (
                        top.tag in INLINE or top.tag == tag or top.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")):
                    count[open_tags.pop().tag] -= 1
                    top = open_tags[-1]
                names = {word.lower() for match in NAMES.findall(found["attributes"])
                         for word in re.split(r"[^A-Za-z]+", "".join(match))}
                own = top.named
                if tag not in FRAMES and names & ASIDE_NAMES:
                    own = len(named)
                    named.append(Named(top.named, bool(names & COMMENT_NAMES)))
                if tag in MAIN and not met_main:
                    met_main, around = True, top.named
                    while around >= 0:
                        named[around].holds_main, around = True, named[around].outer
                count[tag] += 1
                open_tags.append(Open(tag, top.aside or tag in ASIDE_TAGS or tag == "header" and not top.main, top.main or tag in MAIN, own,
                                      top.around if tag in INLINE and tag != "a" else tag))
            top = open_tags[-1]
            pieces.append(Piece(f"{found['end']}{tag}", None, top.aside, top.main, block, top.named))
    return pieces, named


@dataclass
class ContentWeights:
    """Scores of words by their surroundings (``in p``) and of tags by their name."""

    scores: dict[str, float] = field(default_factory=dict)

    def score(self, piece: Piece) -> float:
        if piece.text is None:
            return self.scores.get(piece.kind, -1.0)
        return self.scores.get(piece.kind, 1.0) * len(piece.text.split())

    def extract(self, page: str | None) -> str:
        """The main text: one line for each block, with its white space folded."""
        pieces = pieces_of(page or "")
        best, best_run, total, start = 0.0, (0, 0), 0.0, 0
        for i, piece in enumerate(pieces):
            if total <= 0:
                total, start = 0.0, i
            # What is left out anyway neither helps nor hinders a run.
            total += 0.0 if piece.aside else self.score(piece)
            if total > best:
                best, best_run = total, (start, i + 1)
        blocks: dict[int, list[str]] = {}
        for piece in pieces[slice(*best_run)]:
            if piece.text is not None and not piece.aside:
                blocks.setdefault(piece.block, []).append(piece.text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def learn_content_weights(pages: DataFrame, max_pages: int = 2000) -> ContentWeights:
    """Weights from at most about ``max_pages`` pages, of which those with an ``article`` or ``main`` element teach.

    A kind's weight is the log of how much more often it occurs inside the marked text than outside, held above
    zero for words and below zero for tags. Without such pages words score 1 and tags -1.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                pieces = pieces_of(page.as_py())
                if any(piece.main for piece in pieces):
                    for piece in pieces:
                        if piece.main and piece.aside:
                            continue  # comments and adverts within the marked text say nothing about either side
                        seen[piece.kind, piece.text is not None, piece.main] += 1 if piece.text is None else len(piece.text.split())
        kinds = sorted({key[:2] for key in seen})
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in kinds], pa.string()), pa.array([w for _, w in kinds], pa.bool_()),
             pa.array([seen[k, w, True] for k, w in kinds], pa.int64()),
             pa.array([seen[k, w, False] for k, w in kinds], pa.int64())], ["kind", "word", "inside", "outside"])

    known = pages.where("html is not null and page_id is not null")
    few = thinned(known, "page_id", max_pages, known.count()).select(F.col("html").cast("string"))
    counts = few.mapInArrow(count, "kind string, word boolean, inside bigint, outside bigint").groupBy("kind", "word").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    scores = {}
    for row in counts.collect():
        lean = float(np.log((row["inside"] + 1) / (row["outside"] + 1)))
        scores[row["kind"]] = min(max(lean, 0.05), 5.0) if row["word"] else max(min(lean, -0.05), -20.0)
    return ContentWeights(scores)


def extract_content(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """page_id, url and text of every page; a null, empty or textless page has an empty text."""
    return map_texts(pages, ["page_id", "url"], "html", lambda: lambda page: (weights.extract(page),), {"text": STRING})
