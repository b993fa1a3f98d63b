"""Main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.html_examples import LABELLED_PAGES
from dimforge.sources.tables import read_table

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|svg|iframe|object|canvas|select|button|title"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:/>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text outside an article element, and words in class, id or role that hint at the same.
ASIDE = frozenset("nav aside footer header menu dialog".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments "
                        "disqus respond cookie cookies consent gdpr notice alert sidebar menu nav navigation navbar breadcrumb "
                        "breadcrumbs footer header masthead share sharing social related recommended newsletter subscribe signup "
                        "login popup modal widget toolbar pagination complementary contentinfo search".split())
ARTICLE = frozenset("article main".split())
#: Names of the article's own parts; a header named with one of them is the article's header.
ARTICLE_WORDS = frozenset("article post entry story content".split())
#: Names of readers' comments, and words beside them in names that speak of the page and not of the piece, as in has-comments.
COMMENT_WORDS = frozenset("comment disqu respond".split())
PAGE_WORDS = frozenset("has with without no open closed enabled disabled".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


class Place(NamedTuple):
    """Where a block stands."""

    #: -1 beside the article, 1 in it, 0 unknown.
    side: int = 0
    #: Number of the innermost element whose names hint at a side piece, 0 for none, and these names.
    hint: int = 0
    names: frozenset[str] = frozenset()
    hidden: bool = False
    #: Whether it is among readers' comments, which may be longer than the article.
    comment: bool = False


def _place(tag: str, attrs: str, inside: Place, number: int) -> Place:
    """Place of what an element holds.  An article ends the hints around it, unless its own names repeat them, as in comments."""
    words = {w for m in NAMES.finditer(attrs) for name in next(filter(None, m.groups()), "").lower().split() for w in _hints(name, inside.side)} if attrs else set()
    names = frozenset(w.rstrip("s") for w in words | ({tag} & {"form"}))
    hidden = inside.hidden or bool(HIDDEN.search(attrs))
    if tag in ARTICLE:
        return inside._replace(hidden=hidden) if names & inside.names else Place(1, hidden=hidden)
    side = -1 if tag in ASIDE and not (tag == "header" and inside.side > 0) else inside.side
    return Place(side, number, names, hidden, inside.comment or bool(names & COMMENT_WORDS)) if names else inside._replace(side=side, hidden=hidden)


def _hints(name: str, side: int) -> set[str]:
    words = set(re.split(r"[_-]+", name))
    if words & PAGE_WORDS:
        words = {w for w in words if w.rstrip("s") not in COMMENT_WORDS}
    return (words & ASIDE_WORDS) - ({"header"} if side > 0 or words & ARTICLE_WORDS else set())


def blocks(page: str) -> list[tuple[str, int, float, int, float]]:
    """Visible text blocks of a page in order: text, words, share of words in links, side (see ``Place``), and hint.

    The hint is the share of the page's words outside the innermost element named like a side piece: near 1 in a small
    box, near 0 in a layout round the whole page, and 0 if there is no such element.  Readers' comments always have 1.
    """
    out, parts, linked = [], [], 0
    stack: list[tuple[str, Place]] = []
    place, in_link, at, number = Place(), False, 0, 0
    within, outer = Counter(), {0: 0}

    def flush():
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not place.hidden:
            words = text.count(" ") + 1
            out.append((text, words, min(1.0, linked / words), place.side, -1 if place.comment else place.hint))
            within[place.hint] += words
        parts, linked = [], 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += len(parts[-1].split()) if in_link else 0
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            flush()
            if m["close"]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    place = stack[depth][1]
                    del stack[depth:]
            elif tag not in VOID and tag not in ("html", "body") and not m["attrs"].endswith("/") and (m["attrs"] or tag not in ("p", "li")):
                stack.append((tag, place))
                number += 1
                inner = _place(tag, m["attrs"], place, number)
                if inner.hint == number:
                    outer[number] = place.hint
                place = inner
        elif m["raw"]:
            parts.append(" ")
    parts.append(page[at:])
    flush()
    total = sum(within.values())
    for hint in sorted(outer, reverse=True)[:-1]:
        within[outer[hint]] += within[hint] if outer[hint] else 0
    return [(*b[:4], 1.0 if b[4] < 0 else 1 - within[b[4]] / total if b[4] else 0.0) for b in out]


def block_features(found: list[tuple[str, int, float, int, float]]) -> np.ndarray:
    """Per block: side, hint, words and link share, those of the blocks before and after, and the words of the longest near block on either side.

    Blocks are near up to the next block of links, so that lists and headings between paragraphs are seen as such.
    """
    own = np.array([b[1:3] for b in found], float).reshape(-1, 2)
    where = np.array([b[3:] for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))

    def follows(rows: np.ndarray) -> list[float]:
        """Words of the longest block before each row, back to the last block of links."""
        longest, out = 0.0, []
        for words, links in rows.tolist():
            out.append(longest)
            longest = 0.0 if links >= 0.5 else max(longest, words)
        return out

    text = np.array([follows(own), follows(own[::-1])[::-1]], float).T.reshape(-1, 2)
    return np.hstack([where, own, np.vstack([edge, own[:-1]]) if len(own) else own, np.vstack([own[1:], edge]) if len(own) else own, text])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A greedy Gini tree: a leaf's verdict, or (feature, threshold, at most, above)."""
    if depth == 0 or y.min() == y.max():
        return bool(y.mean() >= 0.5)
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, k, cut, low
    if best is None:
        return bool(y.mean() >= 0.5)
    _, k, cut, low = best
    return k, float(cut), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def classify(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    k, cut, low, high = tree
    return np.where(x[:, k] <= cut, classify(low, x), classify(high, x))


def train_tree(pages=LABELLED_PAGES):
    """The tree for labelled pages, each an HTML text and the set of its blocks that are main text."""
    found = [(blocks(page), main) for page, main in pages]
    return grow_tree(np.vstack([block_features(b) for b, _ in found]), np.array([text in main for b, main in found for text, *_ in b], float))


def main_text(page: str | None, tree) -> str:
    found = blocks(page or "")
    if not found:
        return ""
    return "\n".join(b[0] for b, keep in zip(found, classify(tree, block_features(found))) if keep)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the HTML column replaced by ``text``, the main text of the whole page.

    Blocks are joined by line feeds; white space inside a block is one space.  Null, empty and wholly
    boilerplate pages give the empty text.  Cut-off and unclosed tags are tolerated.  Repeated rows are
    treated alike, and an input column named text is replaced.
    """
    tree = train_tree()
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*rest, F.lit("").alias("text")).schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), texts], [*rest, "text"])

    return pages.select(*rest, html_col).mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
