"""Rule-table jobs against plain-Python versions over the same inputs."""

import unicodedata
from collections import defaultdict

import regex

from tripleloom import jobs
from tripleloom.sources.documents import readable_texts
from tripleloom.sources.tables import read_table


def fold(s):
    return unicodedata.normalize("NFKC", s).lower()


def test_detect_classes_matches_term_counts(spark, sf001):
    terms = defaultdict(int)
    for r in read_table(spark, sf001, "class_terms").collect():
        key = (r.class_name, fold(r.term))
        terms[key] = max(terms[key], r.weight)
    texts = readable_texts(read_table(spark, sf001, "reports")).collect()
    want = {}
    for t in texts:
        body = fold(t.text)
        scores = defaultdict(int)
        for (cls, term), w in terms.items():
            hits = len(regex.findall(r"(?<!\p{L})" + regex.escape(term) + r"(?!\p{L})", body))
            scores[cls] += hits * w
        ranked = sorted(((c, s) for c, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))
        for i, (c, s) in enumerate(ranked):
            want[(t.report_id, i + 1)] = (c, s)
    got = {(r.report_id, r.class_rank): (r.class_name, r.score) for r in jobs.detect_classes(spark, sf001).collect()}
    assert got == want


def test_normalize_units_from_unit_table(spark, sf001):
    units = {r.alias: r for r in read_table(spark, sf001, "unit_aliases").collect()}
    raw = jobs.extract_measurements(spark, sf001).collect()
    got = jobs.normalize_units(spark, sf001).collect()
    assert len(got) == len(raw)

    def key(r):
        return (r.report_id, r.chunk_pos, r.line_pos, r.subject, r.predicate, r.object, r.value)

    want = []
    for r in raw:
        u = units.get(r.unit) if r.unit is not None else None
        if r.unit is None:
            want.append((key(r), None, None, None, None))
        elif u is None:
            want.append((key(r), r.unit, False, None, None))
        else:
            base = None if r.value is None else round(r.value * u.factor + u.offset, 9)
            want.append((key(r), u.unit, True, base, u.base_unit))
    have = [(key(r), r.unit, r.unit_known, None if r.base_value is None else round(r.base_value, 9), r.base_unit)
            for r in got]
    assert sorted(have, key=str) == sorted(want, key=str)


def test_extract_literals_from_mentions(spark, sf001):
    from tripleloom.operators.sections import segment_sections
    from tripleloom.plans.native import partitioned_texts

    cues = [r for r in read_table(spark, sf001, "predicate_cues").collect() if r.kind == "literal"]
    mentions = defaultdict(list)
    for m in jobs.link_entities(spark, sf001).collect():
        mentions[(m.report_id, m.chunk_pos, m.line_pos)].append(m)
    want = []
    for s in segment_sections(partitioned_texts(read_table(spark, sf001, "reports"))).collect():
        for line_pos, line in enumerate(s.text.split("\n")):
            for c in cues:
                pat = r"(?i)(?<!\p{L})" + regex.escape(c.cue) + r"(?!\p{L})"
                for hit in regex.finditer(pat, line):
                    tok = regex.match(r"\s*(\S+)", line[hit.end():])
                    obj = tok.group(1) if tok else ""
                    obj = obj[:-1] if obj.endswith(".") else obj
                    before = [m for m in mentions[(s.report_id, s.chunk_pos, line_pos)] if m.end <= hit.start()]
                    if not obj or not before:
                        continue
                    subj = max(before, key=lambda m: m.end)
                    want.append((s.report_id, s.chunk_pos, line_pos, subj.entity_id, subj.entity_class, c.predicate,
                                 obj, c.target_class, c.weight))
    got = [(r.report_id, r.chunk_pos, r.line_pos, r.subject, r.subject_class, r.predicate, r.object, r.object_class,
            r.confidence) for r in jobs.extract_literals(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_extract_measurements_from_mentions(spark, sf001):
    from tripleloom.operators.sections import segment_sections
    from tripleloom.plans.native import partitioned_texts

    cues = [r for r in read_table(spark, sf001, "predicate_cues").collect() if r.kind == "measurement"]
    aliases = sorted((r.alias for r in read_table(spark, sf001, "unit_aliases").collect()), key=len, reverse=True)
    mentions = defaultdict(list)
    for m in jobs.link_entities(spark, sf001).collect():
        mentions[(m.report_id, m.chunk_pos, m.line_pos)].append(m)
    want = []
    for s in segment_sections(partitioned_texts(read_table(spark, sf001, "reports"))).collect():
        for line_pos, line in enumerate(s.text.split("\n")):
            hits = [(h.start(), h.end(), c) for c in cues
                    for h in regex.finditer(r"(?i)(?<!\p{L})" + regex.escape(c.cue) + r"(?!\p{L})", line)]
            kept = []
            for a, b, c in sorted(hits, key=lambda x: (-(x[1] - x[0]), x[0])):
                if all(b <= ka or kb <= a for ka, kb, _ in kept):
                    kept.append((a, b, c))
            for a, b, c in kept:
                num = regex.match(r"\s*(-?\d+(?:[.,]\d+)?)", line[b:])
                if not num:
                    continue
                rest = line[b + num.end():]
                lead = regex.match(r"\s*", rest).end()
                tail = rest[lead:]
                unit = next((u for u in aliases if tail.startswith(u)
                             and regex.match(r"(?:\s|\.|$)", tail[len(u):])), None)
                if unit is None:
                    run = regex.match(r"\S+", tail)
                    unit = run.group(0)[:-1] if run and run.group(0).endswith(".") else (run.group(0) if run else None)
                    unit = unit or None
                before = [m for m in mentions[(s.report_id, s.chunk_pos, line_pos)] if m.end <= a]
                if not before:
                    continue
                subj = max(before, key=lambda m: m.end)
                want.append((s.report_id, s.chunk_pos, line_pos, subj.entity_id, c.predicate, num.group(1),
                             c.target_class, c.weight, unit, float(num.group(1).replace(",", "."))))
    got = [(r.report_id, r.chunk_pos, r.line_pos, r.subject, r.predicate, r.object, r.object_class, r.confidence,
            r.unit, r.value) for r in jobs.extract_measurements(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_extract_relations_between_adjacent_mentions(spark, sf001):
    from tripleloom.operators.sections import segment_sections
    from tripleloom.plans.native import partitioned_texts

    cues = {r.cue.lower(): r for r in read_table(spark, sf001, "predicate_cues").collect() if r.kind == "relation"}
    texts = {(s.report_id, s.chunk_pos): s.text.split("\n")
             for s in segment_sections(partitioned_texts(read_table(spark, sf001, "reports"))).collect()}
    mentions = defaultdict(list)
    for m in jobs.link_entities(spark, sf001).collect():
        mentions[(m.report_id, m.chunk_pos, m.line_pos)].append(m)
    want = []
    for (rid, cpos, lpos), ms in mentions.items():
        line = texts[(rid, cpos)][lpos]
        ms = sorted(ms, key=lambda m: m.start)
        for a, b in zip(ms, ms[1:]):
            between = regex.sub(r"\s+", " ", line[a.end:b.start].strip()).lower()
            c = cues.get(between)
            if c is not None:
                want.append((rid, cpos, lpos, a.entity_id, a.entity_class, c.predicate, b.entity_id, b.entity_class,
                             c.weight))
    got = [(r.report_id, r.chunk_pos, r.line_pos, r.subject, r.subject_class, r.predicate, r.object, r.object_class,
            r.confidence) for r in jobs.extract_relations(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


IDENTIFIER_CLASS = {"Synthesis": "PolymerSynthesis", "Test": "LapShearTest", "Material": "Material",
                    "Blend": "PolymerBlend"}


def test_link_entities_longest_match(spark, sf001):
    from tripleloom.operators.sections import segment_sections
    from tripleloom.plans.native import partitioned_texts

    lex = {}
    for r in read_table(spark, sf001, "entity_aliases").collect():
        key = r.alias.strip().lower()
        if key and (key not in lex or (r.entity_id, r.entity_class) < lex[key]):
            lex[key] = (r.entity_id, r.entity_class)
    edge_a, edge_b = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
    want = set()
    for s in segment_sections(partitioned_texts(read_table(spark, sf001, "reports"))).collect():
        for line_pos, line in enumerate(s.text.split("\n")):
            cands = []
            for key, (eid, ecls) in lex.items():
                for h in regex.finditer("(?i)" + edge_a + regex.escape(key) + edge_b, line, overlapped=True):
                    if h.group(0).lower() == key:
                        cands.append((h.start(), h.end(), h.group(0), eid, ecls))
            for h in regex.finditer(edge_a + r"(Synthesis|Test|Material|Blend)_[0-9]+" + edge_b, line):
                cands.append((h.start(), h.end(), h.group(0), h.group(0), IDENTIFIER_CLASS[h.group(1)]))
            kept = []
            for c in sorted(cands, key=lambda c: (c[0] - c[1], c[0], c[1], c[2], c[3], c[4])):
                if all(c[1] <= k[0] or k[1] <= c[0] for k in kept):
                    kept.append(c)
            want |= {(s.report_id, s.chunk_pos, line_pos, *k) for k in kept}
    got = {(r.report_id, r.chunk_pos, r.line_pos, r.start, r.end, r.surface, r.entity_id, r.entity_class)
           for r in jobs.link_entities(spark, sf001).collect()}
    assert got == want
