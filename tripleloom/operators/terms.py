"""Places where terms of a table stand in texts, found by one join for all terms.

A term that is bounded by non-letters can only begin where no letter stands before.  One regular expression finds the places
where a few characters fit the beginning of some term.  The first run of letters or single character there is joined with the
terms that begin with it, and what follows is compared with the rest; the cost hardly depends on the number of
terms.  Digits can count as letters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.functions.text import IN_ASCII, LETTER
from tripleloom.operators.joins import bounded_broadcast

#: Longer texts are searched in blocks of so many characters, since every place found carries the rest of its block.
BLOCK = 500


def _any_of(beginnings: Iterable[str]) -> str:
    """A pattern for any of some short texts, character by character."""
    rest: dict[str, set[str]] = {}
    for b in beginnings:
        rest.setdefault(b[:1], set()).add(b[1:])
    return "" if "" in rest else "(?:" + "|".join(f"\\x{{{ord(c):x}}}{_any_of(r)}" for c, r in sorted(rest.items())) + ")"


def find_places(texts: DataFrame, text_col: str, first: str, pattern: str, reach: int, letter: str = LETTER) -> DataFrame:
    """All columns of ``texts`` for every place where ``pattern`` matches and no letter stands before.

    ``first`` lists, as in a character class, the ASCII characters that a match can begin with; they are tested before
    all else.  ``start`` counts the characters before the place.  ``ahead`` is the text from there on: ``reach``
    characters at least, with all of a run of letters that goes on, or up to the end.
    """
    # The blank in front stands for the character before a block, which no place of the block begins with.
    text = F.concat(F.lit(" "), F.col(text_col))
    cut = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{BLOCK + reach + 1}}}+{letter}*+)).{{1,{BLOCK}}}+"), 1)
    blocks = F.when(F.octet_length(text_col) < BLOCK, F.array(text)).otherwise(cut)
    # Java looks behind by whole characters, not by halves of them, only if the pattern holds one beyond 16 bits.
    place = f"(?s)[{first}[^\\x00-\\x7F]](?<![{letter}\U00010000].)(?<=(?=({pattern}.*))[\\s\\S\U00010000])"
    # Classes of single ASCII characters are tested several times faster, so plain ASCII has a pattern of its own.
    in_ascii = f"(?s)[{first}](?<![{IN_ASCII[letter]}].)(?<=(?=({pattern}.*)).)" if first else "((?!))"
    ahead = F.when(F.octet_length("_block") == F.char_length("_block"), F.regexp_extract_all("_block", F.lit(in_ascii), 1)).otherwise(
        F.regexp_extract_all("_block", F.lit(place), 1))
    found = texts.select("*", F.posexplode(blocks).alias("_n", "_block")).select("*", F.explode(ahead).alias("ahead"))
    at = F.char_length("_block") - F.char_length("ahead")
    return found.withColumn("_at", at).filter(F.col("_at").between(1, BLOCK)).select(
        *texts.columns, (F.col("_n") * BLOCK + F.col("_at") - 1).alias("start"), "ahead")


def find_terms(texts: DataFrame, text_col: str, terms: DataFrame, letter: str = LETTER) -> DataFrame:
    """All columns of ``texts`` and ``terms`` for every place where a lower-case ``term`` stands in the text.

    Case does not matter.  ``start`` counts the characters before the place.
    Places of different terms, and of one term with itself, may overlap.  Empty terms stand nowhere.
    """
    head = f"(?s)^(?:{letter}++|.)"
    terms = terms.filter("term != ''").withColumn("_head", F.regexp_extract("term", head, 0))
    # A dotted capital I becomes two characters in lower case, so beginnings end before the second.
    longest, begins = terms.agg(F.max(F.char_length("term")), F.collect_set(F.regexp_extract("term", "(?s)^.[^̇]{0,2}", 0))).head()
    ascii_first = "".join(f"\\x{{{ord(c):x}}}" for b in begins for c in b[0] + b[0].upper() if c.isascii())
    reach = (longest or 0) + 1
    places = find_places(texts, text_col, ascii_first, f"(?iu:{_any_of(begins)})" if begins else "(?!)", reach, letter)
    found = places.withColumn("ahead", F.lower(F.substring("ahead", 1, reach))).withColumn(
        "_head", F.regexp_extract("ahead", head, 0)).join(bounded_broadcast(terms), "_head")
    behind = F.substring("ahead", F.char_length("term") + 1, F.lit(1))
    return found.filter(F.col("ahead").startswith(F.col("term")) & ~behind.rlike(letter)).drop("_head", "ahead")


def count_apart(places: Column, size: Column) -> Column:
    """How many of a term's ``places`` count if, from the left, none may overlap one that counts."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("free"))
    return F.aggregate(F.array_sort(places), start, lambda s, at: F.when(at >= s["free"], F.struct(
        (s["n"] + 1).alias("n"), (at + size).alias("free"))).otherwise(s), lambda s: s["n"])
