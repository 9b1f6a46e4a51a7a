"""Quality rules for documents: repetition found with a suffix array over words.

The suffixes of a text are sorted by doubling: ranks by the first k words give ranks by the first 2k.
Neighbours in that order share the longest common prefixes, so the longer of a suffix's two common
prefixes is the longest passage that starts there and occurs again.  The union of those passages is
the repeated part of the text.  Many documents are sorted at once; suffixes of different documents
never count as equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Words of a window whose repetition the base rule counts.
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A repeated passage has this many words or more.
PASSAGE = 8
#: Limits for clean text: share of its words in repeated passages, and in the longest of them.
MAX_PASSAGES = 0.45
MAX_LONGEST = 0.25
#: Words sorted at once, unless one document has more.
CHUNK_WORDS = 300_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat")


def longest_repeats(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every position, how many words from there on occur again elsewhere in the same document.

    ``words`` holds the word numbers of several documents in a row, ``docs`` the document number of
    every position, ascending.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    end = np.searchsorted(docs, docs, "right")
    order = np.argsort(docs << 32 | words, kind="stable")
    key = (docs << 32 | words)[order]
    same = np.concatenate((key[1:] == key[:-1], [False]))
    repeated = same | np.concatenate(([False], same[:-1]))
    suffixes, same = order[repeated], same[repeated]
    if not len(suffixes):
        return longest
    # Ranks start at 1; 0 stands for the end of a document.  A word found once equals no other.
    slot = np.arange(len(suffixes))
    rank = len(suffixes) + 1 + np.arange(n)
    shared = same.astype(np.int64)  # words that each suffix is known to share with the next one
    levels, width = [], 1
    while True:
        first = np.concatenate(([True], ~same[:-1]))
        rank[suffixes] = np.maximum.accumulate(np.where(first, slot, 0)) + 1
        levels.append((width, rank.astype(np.int32)))
        tied = np.flatnonzero(same | ~first)
        if not len(tied):
            break
        at = suffixes[tied]
        follows = at + width
        key = rank[at] << 32 | np.where(follows < end[at], rank[np.minimum(follows, n - 1)], 0)
        order = np.argsort(key, kind="stable")
        suffixes[tied], key = at[order], key[order]
        same[tied] = np.concatenate((key[1:] == key[:-1], [False]))
        width *= 2
        shared[same] = width
    # Suffixes that parted between k and 2k words share k and what the lower levels add.
    for width, rank in reversed(levels):
        near = np.flatnonzero(shared > width)
        a, b = suffixes[near] + shared[near], suffixes[near + 1] + shared[near]
        inside = (a < end[suffixes[near]]) & (b < end[suffixes[near + 1]])
        near, a, b = near[inside], a[inside], b[inside]
        shared[near[rank[a] == rank[b]]] += width
    longest[suffixes] = np.maximum(shared, np.concatenate(([0], shared[:-1])))
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of ``least`` words or more."""
    start = np.flatnonzero(longest >= least)
    steps = np.bincount(start, minlength=len(longest) + 1) - np.bincount(start + longest[start], minlength=len(longest) + 1)
    return np.cumsum(steps)[:-1] > 0


def _repetition(lines: list[list[bytes]]) -> np.ndarray:
    """Per document (as its words): words in repeated windows, words in repeated passages, longest repeat."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for doc in lines for w in doc], np.int64)
    docs = np.repeat(np.arange(len(lines)), [len(doc) for doc in lines])
    found = np.zeros((3, len(lines)), np.int64)
    if len(words):
        longest = longest_repeats(words, docs)
        for row, least in enumerate((WINDOW, PASSAGE)):
            found[row] = np.bincount(docs[_covered(longest, least)], minlength=len(lines))
        present, starts = np.unique(docs, return_index=True)
        found[2, present] = np.maximum.reduceat(longest, starts)
    return found


def _measure(texts: pa.Array) -> pa.Array:
    rows, waiting, repeated = [], [], []
    size = 0
    for text in texts.to_pylist():
        text = text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        rows.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                     len(lines) - len(set(lines))))
        waiting.append(words)
        size += len(words)
        if size >= CHUNK_WORDS:
            repeated.append(_repetition(waiting))
            waiting, size = [], 0
    repeated.append(_repetition(waiting))
    columns = [*np.array(rows, np.int64).reshape(-1, 4).T, *np.concatenate(repeated, axis=1)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)


def quality_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` for each text; a null text has no words.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts words in three-word
    windows found twice or more in the text, ``n_passage_words`` those in repeats of eight words or
    more; ``longest_repeat`` is in words.
    """
    measure = F.arrow_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))
    return measure(text)


def base_failed(q: Column, min_words: int = MIN_WORDS) -> Column:
    """Too short, or over half of the words in repeated windows."""
    return (q["n_words"] < min_words) | (q["n_repeat_words"] > MAX_REPEATED * q["n_words"])


def is_clean(q: Column, min_words: int = MIN_WORDS) -> Column:
    """Neither failed by the base rule nor beyond the limits on repeated passages."""
    return (~base_failed(q, min_words) & (q["n_passage_words"] <= MAX_PASSAGES * q["n_words"])
            & (q["longest_repeat"] <= MAX_LONGEST * q["n_words"]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, quality)``: the measures of every document; all rows stay, other columns are ignored."""
    return docs.select(F.col(id_col), quality_measures(F.col(text_col)).alias("quality"))


def keep_clean(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns; a null text has no words."""
    return docs.filter(is_clean(quality_measures(F.col(text_col)), min_words))
