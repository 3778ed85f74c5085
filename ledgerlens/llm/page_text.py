"""Main text of web pages: a linear-chain conditional random field over their text blocks.

A block is a stretch of text without a block element's border. Its features are the
tags, classes and ids around it and the shape of its text. Pages that mark their article
with ``<article>`` or ``<main>`` label themselves and train the model, each also in other
layouts, where generic elements with telling names stand for the marked ones.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns

#: Labelled pages that training takes at most, drawn by the hash of their id.
TRAINING_PAGES = 150
#: Formulas stand within sentences, and so do all their parts.
FORMULA = frozenset("math annotation annotation-xml maction maligngroup malignmark menclose merror mfenced mfrac mi "
                    "mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
                    "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE = FORMULA | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
                             "object param q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template svg iframe select textarea".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav aside footer form button menu dialog".split())

#: Element and class names that layouts give to the article and to everything around it.
ARTICLE_NAMES = ("div main", "div content", "div id article body", "div post", "div post content", "div entry content",
                 "div story", "div text", "section article", "div page content", "main", "article", "article post",
                 "td content", "div body text", "div maincontent", "div", "div", "section")
OTHER_NAMES = {
    "menu": ("nav", "div menu", "div nav", "ul navbar", "div navigation", "ul menu", "div breadcrumbs", "div topbar",
             "ul nav links", "div pagination", "div tabs"),
    "header": ("header", "div header", "div masthead", "div id header", "div site header", "div logo", "head title"),
    "footer": ("footer", "div footer", "div copyright", "div bottom", "div legal", "div site footer", "div colophon"),
    "sidebar": ("aside", "div sidebar", "div related", "div widget", "aside sidebar", "div popular", "div share social",
                "div recommended", "div side", "div tags"),
    "advert": ("div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored", "div promo",
               "aside ad", "div adsbox"),
    "notice": ("div cookie", "div cookie notice", "div consent", "div notice", "div alert", "div popup modal",
               "div newsletter", "div subscribe", "div gdpr", "dialog"),
    "form": ("form", "div form", "form search", "div login", "form subscribe", "button", "div search"),
    "comment": ("section comments", "div comments", "div comment", "ol commentlist", "div id comments", "li comment",
                "div reply", "div discussion", "div respond", "article comment", "div disqus thread"),
}


class Block(NamedTuple):
    """Text with white space made even, the names around it, and the share of it in links."""

    text: str
    names: tuple[str, ...]
    linked: float
    tags: frozenset[str]


class _Open(NamedTuple):
    """An open element with all names and tags around its content; equal ones are shared, not copied."""

    tag: str
    names: dict[str, None]
    tags: frozenset[str]
    in_link: bool


class _Blocks(HTMLParser):
    """Collects a page's blocks; elements that were never closed end with the one around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.count: Counter[str] = Counter()
        self.silent = 0
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[Block] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = self.open[-1] if self.open else OUTSIDE
            self.found.append(Block(text, tuple(around.names), self.linked / len(text), around.tags))
        self.parts.clear()
        self.linked = 0

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                closed = [element.tag for element in self.open[i:]]
                self.silent -= sum(name in SILENT for name in closed)
                self.count.subtract(closed)
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._close("p")
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                self._close(tag, frozenset(("ul", "ol", "table", "dl", "select")))
        if tag not in VOID:
            words = [word for key, value in attrs if key in ("class", "id", "role") and value
                     for word in re.findall("[a-z]+", value.lower())]
            around, own = self.open[-1] if self.open else OUTSIDE, dict.fromkeys((tag, *words))
            self.open.append(_Open(
                tag, around.names if own.keys() <= around.names.keys() else around.names | own,
                around.tags if tag in around.tags else around.tags | {tag}, around.in_link or tag == "a"))
            self.count[tag] += 1
            self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT or tag in FORMULA:
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.open and self.open[-1].in_link:
                self.linked += len(data)


OUTSIDE = _Open("", {}, frozenset(), False)


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without scripts, styles and comments."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.found


def features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [*block.names, f"words {words.bit_length()}", f"linked {round(4 * min(block.linked, 1))}",
            f"ends {block.text[-1] if not block.text[-1].isalnum() else 'open'}", f"marks {'©' in block.text}"]


class Chain(NamedTuple):
    """Weights of the field: per feature for the article state, and between neighbours."""

    weights: dict[str, float]
    steps: np.ndarray  # [from, to], with one more row for the first block

    def scores(self, page: list[list[str]]) -> np.ndarray:
        return np.array([[0.0, sum(self.weights.get(name, 0.0) for name in block)] for block in page])

    def decode(self, page: list[list[str]]) -> list[int]:
        """Viterbi: the likeliest sequence of states; 1 marks the article."""
        scores = self.scores(page)
        best, back = self.steps[2] + scores[0], []
        for own in scores[1:]:
            routes = best[:, None] + self.steps[:2]
            back.append(routes.argmax(0))
            best = routes.max(0) + own
        states = [int(best.argmax())]
        for choice in reversed(back):
            states.append(int(choice[states[-1]]))
        return states[::-1]


def train(pages: list[tuple[list[list[str]], list[int]]], passes: int = 6, rate: float = 0.3,
          shrink: float = 1e-4) -> Chain:
    """Maximise the likelihood of the labels, page by page with a step size for each weight."""
    chain, squares = Chain({}, np.zeros((3, 2))), {}
    step_squares, draw = np.full((3, 2), 1e-6), random.Random(1)
    for _ in range(passes):
        for page, labels in draw.sample(pages, len(pages)):
            scores = chain.scores(page)
            ahead, behind = [chain.steps[2] + scores[0]], [np.zeros(2)]
            for own in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + chain.steps[:2], axis=0) + own)
            for own in scores[:0:-1]:
                behind.append(np.logaddexp.reduce(chain.steps[:2] + own + behind[-1], axis=1))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1])
            gradient = np.zeros((3, 2))
            gradient[2] -= np.exp(ahead[0] + behind[0] - total)
            gradient[2, labels[0]] += 1
            for i, (block, label) in enumerate(zip(page, labels, strict=True)):
                slope = label - float(np.exp(ahead[i][1] + behind[i][1] - total))
                for name in block:
                    own = slope - shrink * chain.weights.get(name, 0.0)
                    squares[name] = squares.get(name, 1e-6) + own * own
                    chain.weights[name] = chain.weights.get(name, 0.0) + rate * own / squares[name] ** 0.5
                if i:
                    gradient[:2] -= np.exp(ahead[i - 1][:, None] + chain.steps[:2] + scores[i] + behind[i] - total)
                    gradient[labels[i - 1], label] += 1
            step_squares += gradient**2
            chain.steps[:] += rate * gradient / np.sqrt(step_squares)
    return chain


def _in_article(block: Block) -> bool:
    return bool(block.tags & ARTICLE) and not block.tags & ASIDE


def _in_layouts(page: list[Block], draw: random.Random, layouts: int = 5) -> Iterator[tuple[list[list[str]], list[int]]]:
    """The page as it is, then rearranged: its article among parts that other pages have around theirs."""
    yield [features(block) for block in page], [int(_in_article(block)) for block in page]
    article = [block for block in page if _in_article(block)]
    others = [block for block in page if not _in_article(block)] or article
    for _ in range(layouts):
        frame = ("html", "body", *draw.choice(((), ("div", "wrapper"), ("div", "container", "page"), ("div", "row", "main"))))
        parts = []
        for kind, names in OTHER_NAMES.items():
            for _ in range(draw.randrange(3)):
                source = article if kind == "comment" or draw.random() < 0.3 else others
                around = frame + tuple(draw.choice(names).split()) + draw.choice(((), ("p",), ("div",), ("ul", "li"), ("span",), ("h2",)))
                linked = 1.0 if kind == "menu" else draw.choice((0.0, 0.0, 1.0))
                parts.append((kind in ("footer", "comment") or draw.random() < 0.4,
                              [block._replace(names=around, linked=linked) for block in draw.choices(source, k=draw.randint(1, 4))]))
        around = frame + tuple(draw.choice(ARTICLE_NAMES).split())
        own = [block._replace(names=tuple(dict.fromkeys(around + tuple(
            name for name in block.names if name in INLINE or name in ("p", "h1", "h2", "h3", "ul", "li", "td", "blockquote")))))
            for block in article]
        draw.shuffle(parts)
        rows = [(block, 0) for after, part in parts if not after for block in part]
        rows += [(block, 1) for block in own]
        rows += [(block, 0) for after, part in parts if after for block in part]
        yield [features(block) for block, _ in rows], [label for _, label in rows]


def fit_extractor(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
                  training_pages: int = TRAINING_PAGES) -> Chain:
    """Train on at most ``training_pages`` of the pages that mark their article.

    Raises a ``ValueError`` if there are pages but none to learn from; a model trained on
    another table then does for them. For a table without any text, the model is empty.
    """
    html = F.col(f"`{html_column}`")
    marked = (pages.where(html.rlike("(?i)<(article|main)[\\s>]") & (F.length(html) < 100_000))
              .orderBy(F.xxhash64(id_column), id_column).limit(training_pages).select(html.alias("html")))
    draw, labelled = random.Random(2), []
    for html in marked.toArrow()["html"].to_pylist():
        page = blocks(html)
        if any(map(_in_article, page)):
            labelled += _in_layouts(page, draw)
    if not labelled and not pages.where(F.col(f"`{html_column}`").rlike("\\S")).isEmpty():
        raise ValueError("no page to train on: none under 100,000 characters marks its text with <article> or <main>; "
                         "use a model trained on other pages")
    return train(labelled)


def extract_text(df: DataFrame, chain: Chain, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the article's blocks, one per line, as a text column; null and empty pages give an empty text.

    An input column with that name is replaced.
    """
    at = df.columns.index(html_column)

    def main_text(html: str | None) -> str:
        page = blocks(html or "")
        states = chain.decode([features(block) for block in page]) if page else []
        return "\n".join(block.text for block, state in zip(page, states, strict=True) if state)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(main_text, batch.column(at).to_pylist()), pa.string())]

    return add_columns(df, compute, T.StructType([T.StructField(text_column, T.StringType())]))
