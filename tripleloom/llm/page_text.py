"""Main text of web pages by the best-scoring stretch of words and tags.

A page is read as a row of words and tags.  Each word scores by the elements around it, each tag costs a
little, and one linear scan finds the stretch with the highest sum: the article.  Blocks inside it that
score below zero, such as adverts, are left out.  Weights come from labelled pages: a logistic
regression on the names of the elements around each word, their classes, ids and roles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.page_examples import LABELLED_PAGES

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A paragraph left open ends where one of these begins.
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                     "ol p pre section table ul".split())
#: Elements whose content is never text of the page.
HIDDEN = "script style title textarea template noscript iframe svg select button"
BIAS = ""
#: The most that a word scores for or against the stretch around it.  A long advert must not part an article.
FOR, AGAINST = 1.0, 0.3

#: A name goes on after a hyphen: ``svg-icon`` is an element of its own.  Of the hidden ones, only ``<svg/>`` can close itself.
_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?![^\s/>])(?:[^"'>]++|"[^"]*"|'[^']*')*+>(?<=/>)"""
    rf"""|<({HIDDEN.replace(" ", "|")})(?![^\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|([^<]+|<)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I).findall
_PARTS = re.compile(r"[a-z]+").findall


def _features(tag: str, attributes: str) -> set[str]:
    named = {p.rstrip("s") for value in _NAMES(attributes) for p in _PARTS(value.lower())} if attributes else set()
    return {f"<{tag}>"} | named


def read_blocks(html: str, weights: dict[str, float]) -> Iterator[tuple[str, float, set[str]]]:
    """The page's blocks of text in order: text, mean weight of its words, and the features around its start.

    An empty text stands for a tag between blocks.
    """
    stack: list[tuple[str, list[str]]] = []
    opened: dict[str, int] = {}
    around: dict[str, int] = {}
    weight = weights.get(BIAS, 0.0)
    parts: list[str] = []
    total, words, first = 0.0, 0, set()

    def leave(tag: str) -> None:
        nonlocal weight
        while stack:
            name, own = stack.pop()
            opened[name] -= 1
            for f in own:
                around[f] -= 1
                if not around[f]:
                    weight -= weights.get(f, 0.0)
            if name == tag:
                return

    for token in _TOKENS.finditer(html):
        text, tag = token[5], (token[3] or "").lower()
        if text:
            text = unescape(text)
            if n := len(text.split()):
                first = first if words else {f for f, k in around.items() if k}
                total, words = total + n * weight, words + n
            parts.append(text)
            continue
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
                continue
            if words:
                yield " ".join("".join(parts).split()), total / words, first
            parts, total, words = [], 0.0, 0
            yield "", 0.0, set()
        if token[2]:
            if opened.get(tag):
                leave(tag)
            continue
        if tag in ENDS_PARAGRAPH and opened.get("p"):
            leave("p")
        if tag not in VOID:
            own = list(_features(tag, token[4]))
            stack.append((tag, own))
            opened[tag] = opened.get(tag, 0) + 1
            for f in own:
                around[f] = around.get(f, 0) + 1
                if around[f] == 1:
                    weight += weights.get(f, 0.0)
    if words:
        yield " ".join("".join(parts).split()), total / words, first


def learn_weights(pages: list[str], rounds: int = 3000, shrink: float = 2e-4) -> dict[str, float]:
    """Weights of features for words in main text, from pages that mark it by ``[[`` and ``]]``.

    A block counts as main text if it starts with a mark.
    """
    blocks = [(text.startswith("[["), around) for page in pages for text, _, around in read_blocks(page, {}) if text]
    names = [BIAS, *sorted({f for _, around in blocks for f in around})]
    x = np.array([[f == BIAS or f in around for f in names] for _, around in blocks], float)
    y = np.array([main for main, _ in blocks], float)
    w = np.zeros(len(names))
    for _ in range(rounds):
        w += x.T @ (y - 1 / (1 + np.exp(-x @ w))) / len(y) - shrink * w
    return dict(zip(names, w.tolist()))


def tag_cost(pages: list[str]) -> float:
    """What a tag costs, in words: an eighth of the tags per word in marked text."""
    inside = [text for page in pages for text in re.findall(r"\[\[.*\]\]", page, re.S)]
    return sum(t.count("<") for t in inside) / sum(len(re.sub("<[^>]*>", " ", t).split()) for t in inside) / 8


def main_text(html: str, weights: dict[str, float], cost: float) -> str:
    """Text of the blocks that score above zero in the best stretch of the page."""
    blocks = [(text, max(-AGAINST, min(FOR, weight))) for text, weight, _ in read_blocks(html, weights)]
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i, (text, weight) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        total += weight * (text.count(" ") + 1) if text else -cost
        if total > best:
            best, found = total, (start, i + 1)
    return " ".join(text for text, weight in blocks[slice(*found)] if text and weight > 0)


def extract_main_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``text_col``.

    A null or empty page, or one without main text, gives the empty text.  Blocks have single spaces
    inside and between them; nothing is cut.  A column already named ``text_col`` is replaced.
    """
    weights, cost = learn_weights(labelled), tag_cost(labelled)

    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", weights, cost) for h in html], pa.string())

    return pages.withColumn(text_col, F.arrow_udf(extract, "string")(F.col(html_col)))
