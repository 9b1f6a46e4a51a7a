"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans, which always count.  Looser patterns propose further candidates,
such as numbers written without a country code.  No text is labelled by hand; instead several labelers
vote on every candidate, strict ones included: a pattern, lists of known endings and prefixes, and words
and characters around the span.  Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is and how likely each candidate is real.  A logistic regression on the form of the
spans, trained on those likelihoods, decides on the candidates.

Candidates with equal votes and form are counted together, so training sees a small table whatever the
size of the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
ACCEPTED = 0.9

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_SPELT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+").finditer
#: A card number that stands beside other digits, so that the strict pattern takes too much.
_CARD_ALONE = re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])").finditer
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}").finditer
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Common last parts of domains.
DOMAINS = set("com org net edu gov mil int info biz io co ai app dev de fr es it nl be at ch uk us ca au nz jp cn kr in br "
              "mx ar cl se no dk fi pl cz sk hu ro bg gr pt ie ru ua tr il za eu".split())
#: First digits of card numbers.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "36", "38", "6011", "65", "35", "62", "22", "23", "24", "25", "26", "27")
#: Words that announce each kind, and words that announce other numbers.
ANNOUNCES = {
    "email": {"mail", "email", "contact", "write", "from", "to", "address"},
    "ip": {"ip", "host", "server", "client", "address", "from", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "pay", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "sms", "whatsapp"},
}
OTHER_NUMBERS = {"version", "release", "isbn", "issn", "order", "invoice", "serial", "part", "section", "id", "no", "ref",
                 "total", "usd", "eur", "page", "doi"}


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    base: bool
    #: Votes and form of the candidate, as text.
    signs: str


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Base spans ``(kind, start, end)``: leftmost matches of each kind that do not overlap, checked afterwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        # The local part reaches back to its first character, but not into the address before.
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN(text, at + 1)):
            end = domain.end()
            yield 0, start, end
        at = text.find("@", at + 1)
    for m in _IP(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield 1, *m.span()
    for m in _CARD(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield 2, *m.span()
    if "+" in text:
        for m in _PHONE(text):
            if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                yield 3, *m.span()


def _loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    if "at)" in text or "at]" in text:
        yield from ((0, *m.span()) for m in _SPELT_EMAIL(text))
    yield from ((1, *m.span()) for m in _IP(text))
    yield from ((2, *m.span()) for m in _CARD_ALONE(text))
    for m in _NUMBER(text):
        yield (2 if len(_NOT_DIGITS.sub("", m[0])) >= 13 else 3), *m.span()


def _signs(text: str, kind: int, start: int, end: int) -> str:
    """Votes (``+`` for, ``-`` against, ``.`` none) of the labelers, then the form of the span."""
    span, name = text[start:end], KINDS[kind]
    digits = _NOT_DIGITS.sub("", span)
    valid = {0: lambda: "@" in span, 1: lambda: all(len(p) <= 3 and int(p) <= 255 for p in span.split(".")),
             2: lambda: 16 <= len(digits) <= 19 and passes_luhn(digits), 3: lambda: span[0] == "+" and 8 <= len(digits) <= 15}[kind]()
    known = {0: lambda: span.rpartition(".")[2].lower() in DOMAINS, 1: lambda: span.partition(".")[0] not in ("0", "1", "2"),
             2: lambda: digits.startswith(ISSUERS), 3: lambda: span[0] in "+(" and digits[0] != "0"}[kind]()
    near = {w.strip(".:,;#()=").lower() for w in text[max(0, start - 40):start].split()[-4:]}
    around = text[max(0, start - 1):start] + text[end:end + 1]
    apart = not any(c.isalnum() or c in "_=/\\#$%\"'" for c in around)
    votes = ("+" if valid else "-", "+" if known else "-", "+" if near & ANNOUNCES[name] else ".",
             "-" if near & OTHER_NUMBERS else ".", "+" if apart else "-")
    breaks = "".join(sorted(set(_NOT_DIGITS.findall(span)))) if kind > 1 else ""
    form = (name, f"valid {valid}", f"apart {apart}", f"size {min(len(digits), 20) if kind > 1 else 0}", f"breaks {len(breaks)}",
            f"opens {span[0] if span[0] in '+(' else ''}")
    return "".join(votes) + "|" + "|".join(f"{name} {f}" for f in form)


def candidate_spans(text: str) -> list[Span]:
    """Base spans, and looser ones that overlap none of them nor each other; by kind and start."""
    found = [Span(*s, True, _signs(text, *s)) for s in strict_spans(text)]
    base = sorted((s.start, s.end) for s in found)
    starts, ends = [s for s, _ in base], list(accumulate((e for _, e in base), max))
    loose: list[tuple[int, int]] = []
    for kind, start, end in _loose_spans(text):
        i, k = bisect_left(starts, end), bisect_left(loose, (end, 0))
        if (not i or ends[i - 1] <= start) and (not k or loose[k - 1][1] <= start):
            loose.insert(k, (start, end))
            found.append(Span(kind, start, end, False, _signs(text, kind, start, end)))
    return sorted(found)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each row of ``votes`` is real, by expectation-maximisation.

    Each labeler has its own chance of each vote for real and for false candidates; labelers err
    independently.  ``counts`` says how often a row occurs.  The first guess is the majority.
    """
    real = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        like = np.zeros((2, len(votes)))
        for side, share in enumerate((1 - real, real)):
            weight = counts * share
            like[side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                n = np.array([weight[labeler == v].sum() + 0.1 for v in (-1, 0, 1)])
                like[side] += np.log(n / n.sum())[labeler + 1]
        real = 1 / (1 + np.exp(np.clip(like[0] - like[1], -50, 50)))
    return real


def learn_span_weights(texts: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Weights of the span classifier, from the votes on every candidate of all ``texts``."""
    def signs(texts: pa.Array) -> pa.Array:
        return pa.array([[s.signs for s in candidate_spans(t.as_py() or "")] for t in texts], pa.list_(pa.string()))

    found = texts.select(F.explode(F.arrow_udf(signs, "array<string>")(F.col(text_col))).alias("signs"))
    # A few votes and properties with few values each: at most some thousand different rows.
    rows = sorted(found.groupBy("signs").count().collect())
    if not rows:
        return {}
    counts = np.array([n for _, n in rows], float)
    forms = [signs.split("|")[1:] for signs, _ in rows]
    votes = np.array([["-.+".index(v) - 1 for v in signs.split("|")[0]] for signs, _ in rows])
    real = np.empty(len(rows))
    for kind in {f[0] for f in forms}:
        own = np.array([f[0] == kind for f in forms])
        real[own] = reliabilities(votes[own], counts[own])
    names = sorted({x for f in forms for x in f})
    x = np.array([[n in f for n in names] for f in forms], float)
    w, weight = np.zeros(len(names)), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(3000):
        w += 2 * (x.T @ (weight * (real - 1 / (1 + np.exp(-x @ w)))) - 1e-5 * w)
    return dict(zip(names, w.tolist()))


def accepted_spans(text: str, weights: dict[str, float]) -> list[Span]:
    """Base spans and the candidates that the classifier accepts, by kind and start."""
    def likely(s: Span) -> bool:
        return 1 / (1 + np.exp(-sum(weights.get(f, 0.0) for f in s.signs.split("|")[1:]))) >= ACCEPTED

    return [s for s in candidate_spans(text) if s.base or likely(s)]


def personal_spans(text: Column, weights: dict[str, float]) -> Column:
    """``array<struct<kind, start, end, base>>`` by kind in the order of ``KINDS``, then start; null has none.

    Places are code points from 0, ``end`` exclusive.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "base": s.base}
                          for s in accepted_spans(t.as_py() or "", weights)] for t in texts], pa.list_(kind))

    return F.arrow_udf(find, "array<struct<kind:string,start:long,end:long,base:boolean>>")(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` of every document, with a classifier learnt from all of them; other columns are ignored."""
    weights = learn_span_weights(docs, text_col)
    return docs.select(F.col(id_col), personal_spans(F.col(text_col), weights).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle brackets; null texts stay null."""
    weights = learn_span_weights(docs, text_col)

    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for text in texts.to_pylist():
            end, parts = 0, []
            for s in sorted(accepted_spans(text or "", weights), key=lambda s: s.start):
                if s.end > end:
                    parts += [text[end:s.start], f"<{KINDS[s.kind]}>"] if s.start >= end else []
                    end = s.end
            masked.append("".join(parts) + text[end:] if parts else text)
        return pa.array(masked, pa.string())

    return docs.withColumn(text_col, F.arrow_udf(mask, "string")(F.col(text_col)))
