"""Operators on documents against plain Python, on small rows with odd ones among them."""

import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripleloom.llm.license_rules import RULES, Rule
from tripleloom.llm.licenses import scan_licenses
from tripleloom.llm.packing import best_fit, evolve, pack_documents
from tripleloom.llm.personal import KINDS, accepted_spans, find_personal_data, learn_span_weights, mask_personal_data, passes_luhn, strict_spans
from tripleloom.llm.quality import judge_quality, keep_clean, longest_repeats
from tripleloom.llm.simhash import _joined, keep_one_of_each, near_duplicates
from tripleloom.llm.tokens import vocabulary

BLANK = "\x20\x09-\x0d"


def documents(spark, texts):
    """Documents with ids from 1, and columns whose names the operators use themselves."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    return df.withColumns({c: F.lit("x") for c in ("id", "mark", "words", "quality", "spans", "root", "row")})


# --- quality ---

def test_longest_repeats_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        docs = [[rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(0, 25))] for _ in range(3)]
        expected = []
        for d in docs:
            for i in range(len(d)):
                expected.append(max([next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0)
                                     for j in range(len(d)) if j != i], default=0))
        words, numbers = [w for d in docs for w in d], np.repeat(np.arange(3), [len(d) for d in docs])
        assert longest_repeats(np.array(words, np.int64), numbers).tolist() == expected


def test_quality_of_odd_texts(spark):
    unique = " ".join(f"w{i}" for i in range(80))
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [None, "", " \n\t", "one # two\none # two\n\none * two", unique, f"{unique} {passage} x {passage} y {passage} z {passage}",
             "\n".join([passage] * 5), "the " * 3000, unique + " x"]
    found = {r.doc_id: r.quality for r in judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        words = re.findall(f"[^{BLANK}]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else set(range(3000))
        lines = [x for x in (text or "").split("\n") if re.search(f"[^{BLANK}]", x)]
        assert found[i][:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                len(lines) - len(set(lines)), len(again)), text
    kept = {r.doc_id for r in keep_clean(documents(spark, texts)).select("doc_id").collect()}
    assert kept == {5, 9}


# --- near duplicates ---

def brute_fingerprint(text):
    words = re.findall(rf"[^{BLANK}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(f"W{rng.randrange(500)}" for _ in range(300)) for _ in range(6)]
    texts = [None, "", "  ", "one", "ONE", "one two", *base, *base]
    texts += [b.replace(b.split()[k], "changed", 1) for b in base for k in (5, 100)]
    marks = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = sorted(near_duplicates(documents(spark, texts), shingle=3).collect())
    assert [(r.doc_id, r.fingerprint, r.component_id) for r in found] == [
        (i + 1, f"{m:016x}", g + 1) for i, (m, g) in enumerate(zip(marks, group))]
    kept = keep_one_of_each(documents(spark, texts).unionByName(documents(spark, texts[:3])), shingle=3)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g + 1 for g in group})
    assert near_duplicates(documents(spark, texts).limit(0), shingle=3).count() == 0


def test_different_texts_under_one_id_stay(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(4))
    rows = [(2, a), (2, b), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 1), (b, 2), (c, None), (d, 3)])


def test_links_connect_what_chains_of_near_marks_connect():
    rng = random.Random(4)
    marks = [rng.getrandbits(63)]
    while len(marks) < 60:
        marks.append(rng.choice(marks) ^ sum(1 << rng.randrange(63) for _ in range(3)))
    links = list(_joined(np.array(sorted(set(marks))), 3))
    assert len(links) == len(set(marks)) - 1 and {m for link in links for m in link} == set(marks)


# --- licences ---

def test_phrases_and_rules(spark):
    texts = [None, "", "Some words, CC-BY 4.0 and cc by; All rights\nreserved.", "Licensed under the Apache License, Version 2.0.",
             "This is the MIT License", "GNU General Public License v3.0 or any later version", "mit der Zeit", "(c) Copyright 2020 Ann",
             "Creative Commons Attribution-NonCommercial 4.0", "é all rights reserved all rights reserved", "general public license " * 3000,
             "Unauthorized copying is prohibited. Copyright 2020 Acme", "Unauthorized use of this copyright notice"]
    r = {x.doc_id: x for x in scan_licenses(documents(spark, texts)).collect()}
    assert (r[1].n_words, r[1].n_base, r[1].first_word, r[1].labels, r[1].score) == (0, 0, None, "", 0.0) == r[2][1:4] + r[2][6:]
    assert (r[3].n_words, r[3].n_base, r[3].first_word, r[3].last_word) == (12, 3, 2, 9)
    assert (r[3].base_labels, r[3].labels) == ("cc-by,reserved", "cc-by,cc-by-4.0,reserved")
    assert r[4].labels == "apache-2.0,licensed" and r[5].labels == "mit" and r[6].labels == "gpl,gpl-3.0-or-later"
    assert r[7].labels == "" and r[7].score == 0 and r[8].labels == "copyright" and r[9].labels == "cc-by-nc-4.0"
    assert (r[10].n_base, r[10].first_word, r[10].last_word) == (2, 1, 4)
    assert (r[11].n_words, r[11].n_base, r[11].last_word) == (9000, 3000, 8997)
    assert r[12].labels == r[13].labels == "copyright,proprietary"


def test_key_sentences_may_lie_far_apart(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    end, advert, filler = "without specific prior written permission. ", "All advertising materials mentioning features. ", "word \u2028 " * 200_000
    texts = [bsd + filler + end, bsd + filler + advert + filler + end, bsd + filler, bsd + "MIT License " + end + bsd, end + bsd,
             bsd * 20_000, bsd + advert * 3 + end, bsd + end, bsd + advert + bsd + end]
    labels = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert [labels[i + 1] for i in range(len(texts))] == [
        "bsd-3-clause", "bsd-4-clause", "bsd-2-clause", "bsd-2-clause,bsd-3-clause,mit", "bsd-2-clause", "bsd-2-clause", "bsd-4-clause",
        "bsd-3-clause", "bsd-3-clause,bsd-4-clause"]


def test_only_matches_inside_an_earlier_one_are_dropped(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(400)]
    for _ in range(4):
        rules = [Rule("", "", str(i), " ".join(rng.choices(["a", "b", "c", "[ab]"], k=rng.randint(1, 4))), i / 10) for i in range(5)]
        found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts), rules).collect()}
        for i, text in enumerate(texts, 1):
            claimed, expected = [], []
            for rule in rules:
                spans = [m.span() for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", f" {text} ")]
                if any(not any(c <= a and b <= d for c, d in claimed) for a, b in spans):
                    expected.append(rule.label)
                claimed += spans
            assert found[i] == ",".join(expected), (text, rules)


def test_every_rule_holds_its_stem():
    assert all(rule.stem.split()[0][:5] in rule.pattern for rule in RULES) and len(RULES) > 200


# --- personal data ---

def brute_spans(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found)


#: Invented contact data; the card number is the one that card firms publish for tests.
CARD = "4111 1111 1111 1111"


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "@", "mail.com", ".", "..", "-", "1", "12", "255", "256", "1.2.3.4", "+", "+1 ", "(", " ", ")", CARD,
             CARD.replace(" ", ""), "_", "555-1234", "é", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(strict_spans(text)) == brute_spans(text), text


def test_personal_data_of_odd_rows(spark):
    # The votes of this made-up corpus teach that valid cards beside other digits are real.
    texts = [None, "", "no data", f"pay by card {CARD} now", f"cards {CARD} {CARD} here", "mail ann@x.example or call +1 (555) 010-2030",
             "order 1234567890123456 shipped", "host 10.0.0.1 runs version 1.2.3.999", "a" * 50_000, "@" * 2000] + [f"my card {CARD}"] * 40 + [
             "order 1234 5678 9012 3456"] * 40
    docs = documents(spark, texts)
    found = {r.doc_id: [(KINDS.index(s.kind), s.start, s.end, s.base) for s in r.spans] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts, 1):
        assert [s[:3] for s in found[i] if s[3]] == brute_spans(text or "")
    assert [s[1:3] for s in found[5]] == [(6, 25), (26, 45)] and not found[5][0][3]
    assert not found[7] and not found[90]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1] is None and masked[5] == "cards <card> <card> here" and masked[6] == "mail <email> or call <phone>"
    assert learn_span_weights(docs.limit(0)) == {} and accepted_spans("", {}) == []


# --- packing ---

@pytest.mark.parametrize("lots", [20_000, 60])
def test_packing_holds_every_piece_once(spark, monkeypatch, lots):
    monkeypatch.setattr("tripleloom.llm.packing.LOT", lots)
    rng = random.Random(6)
    texts = [None, "", *("word " * rng.randint(0, 90) for _ in range(300)), "long " * 500]
    rows = pack_documents(documents(spark, texts), vocabulary(None, "word_bpe_49k.json"), size=100, end_id=1, with_ids=True).collect()
    lengths = {i: len((t or "").split()) + 1 for i, t in enumerate(texts, 1)}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(np.frombuffer(r.ids, "<u4")) == min(100, lengths[r.doc_id] - r.start) and r.start == 100 * r.piece
    assert len(rows) == sum(-(-n // 100) for n in lengths.values())
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 100
    # No more than first-fit needs with the longest pieces first, but for one sequence per lot.
    room = []
    for n in sorted((r.length for r in rows), reverse=True):
        fitting = next((k for k, left in enumerate(room) if left >= n), None)
        if fitting is None:
            room.append(100 - n)
        else:
            room[fitting] -= n
    assert len(places) <= len(room) + len(rows) // lots
    assert pack_documents(documents(spark, ["a"]).limit(0), vocabulary(None, "word_bpe_49k.json"), 100, 1).count() == 0


def test_search_beats_best_fit_of_falling_lengths():
    rng = np.random.default_rng(1)
    lengths = np.concatenate([rng.integers(1366, 2048, 1500), rng.integers(600, 1366, 1500)])
    falling = best_fit(lengths, np.argsort(-lengths, kind="stable"), 4096, np.full(len(lengths), -1), np.empty(0, np.int64))
    found = evolve(lengths, 4096, [], seed=2)
    assert found.max() < falling.max() - 5 and np.bincount(found, lengths).max() <= 4096


def test_many_mentions_take_time_in_proportion():
    # Made-up mentions: no address among them, but one at the end.
    text = "thanks @ann and @bob, " * 200_000 + "ann@x.example"
    start = time.time()
    assert list(strict_spans(text)) == [(0, len(text) - 13, len(text))]
    assert time.time() - start < 10
