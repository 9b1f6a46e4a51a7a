"""Licence statements in documents, found with ordered signature rules.

A text is reduced to lower-case words.  Few texts contain any of the rules' stems; only those are
searched, and of the rules only those whose keyword occurs.  Rules run in order of priority.  A match
that lies inside one of an earlier rule is not reported: ``apache license version 2 0`` gives one label,
not a second one for the bare name.  Matches that only overlap are both reported.  Where a rule asks for several
sentences in order, they may lie any distance apart, and what stands between them stays free for other rules.

Everything is column expressions: no shuffle, and each row is judged on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.llm.license_rules import RULES, Rule

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are always reported, wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_CONFIDENCE = 0.5


def words_of(text: Column) -> Column:
    """The words of a text, each after one space, and a last space; a text without words gives one space."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), NOT_WORD, " ")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _any_in(text: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, (F.contains(text, F.lit(p)) for p in parts))


def _running_sums(numbers: Column) -> Column:
    """Sums of an array up to each place: every step adds what lies 1, 2, 4 ... places before."""
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size(numbers))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))))


def _spans(ends: Column, new: bool) -> Column:
    """``(start, new, end)`` of the matches, from the ends of the parts of a text of which every second is a match."""
    return F.transform(F.sequence(F.lit(1), F.size(ends) - 2, F.lit(2)), lambda i: F.struct(
        F.get(ends, i - 1).alias("start"), F.lit(new).alias("new"), F.get(ends, i).alias("end")))


def _any_outside(spans: Column) -> Column:
    """Whether a new span lies inside none of the others."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(False).alias("outside"))
    return F.aggregate(F.array_sort(spans), start, lambda s, span: F.struct(
        F.when(span["new"], s["reach"]).otherwise(F.greatest(s["reach"], span["end"])).alias("reach"),
        (s["outside"] | (span["new"] & (span["end"] > s["reach"]))).alias("outside")), lambda s: s["outside"])


def _detect(words: Column, rules: list[Rule]) -> Column:
    """``(labels, score)`` of the rules that match; ``score`` is the confidence of the surest."""
    def marked(rule: Rule) -> str:
        groups = re.compile(rule.pattern).groups
        return f"|{'|'.join(f'${i}' for i in range(1, groups + 1)) or '$0'}|"

    table = F.array(*(F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.label).alias("label"),
                               F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
                               F.lit(marked(r)).alias("marked"), F.lit(r.confidence).alias("confidence")) for r in rules))

    def sizes(rule: Column) -> Column:
        parts = F.split(F.regexp_replace(words, rule["pattern"], rule["marked"]), r"\|")
        return F.struct(rule["label"].alias("label"), rule["confidence"].alias("confidence"),
                        F.transform(parts, F.octet_length).alias("sizes"))

    def apply(found: Column, match: Column) -> Column:
        outside = _any_outside(F.concat(found["claimed"], _spans(match["ends"], True)))
        return F.when(outside, F.struct(
            F.concat(found["claimed"], _spans(match["ends"], False)).alias("claimed"),
            F.array_append(found["labels"], match["label"]).alias("labels"),
            F.greatest(found["score"], match["confidence"]).alias("score"))).otherwise(found)

    start = F.struct(F.array().cast("array<struct<start:int,new:boolean,end:int>>").alias("claimed"),
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    used = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    matches = F.transform(F.filter(F.transform(used, sizes), lambda m: F.size(m["sizes"]) > 1), lambda m: F.struct(
        m["label"].alias("label"), m["confidence"].alias("confidence"), _running_sums(m["sizes"]).alias("ends")))
    return F.aggregate(matches, start, apply, lambda found: F.struct(found["labels"], found["score"]))


def scan_licenses(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every document, one row each.

    Columns: ``n_words``; ``n_base``, the places of ``PHRASES``; ``first_word`` and ``last_word``, where the
    first and last of those start, counted from 0, or null; ``base_labels`` of the phrases found; ``labels``
    of phrases and rules; ``score`` from 0, no sign of a licence, to 1.  Labels are distinct, sorted and joined
    by commas.  A null text has no words.  Further columns are ignored.
    """
    phrase = f"(?:{'|'.join(PHRASES)})(?= )"
    words = F.col("words")
    texts = docs.select(F.col(id_col), words_of(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    nothing = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    has_phrase = _any_in(words, PHRASES)
    found = texts.select(
        id_col, (_spaces(words) - 1).alias("n_words"),
        F.when(has_phrase, F.regexp_count(words, F.lit(f"(?<= ){phrase}"))).otherwise(0).cast("long").alias("n_base"),
        F.when(has_phrase, _spaces(F.regexp_extract(words, f"(?s)^(.*? ){phrase}", 1)) - 1).alias("first_word"),
        F.when(has_phrase, _spaces(F.regexp_extract(words, f"(?s)^(.* ){phrase}", 1)) - 1).alias("last_word"),
        F.when(has_phrase, F.array_compact(F.array(*(
            F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items())))
        ).otherwise(F.array().cast("array<string>")).alias("base"),
        F.when(_any_in(words, {r.stem for r in rules}), _detect(words, rules)).otherwise(nothing).alias("found"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    score = F.greatest(F.col("found.score"), F.when(F.size("base") > 0, PHRASE_CONFIDENCE).otherwise(0.0))
    place = {c: F.when(F.col("n_base") > 0, F.col(c)).alias(c) for c in ("first_word", "last_word")}
    return found.select(id_col, "n_words", "n_base", place["first_word"], place["last_word"],
                        joined(F.col("base")).alias("base_labels"),
                        joined(F.concat("base", "found.labels")).alias("labels"), score.alias("score"))
