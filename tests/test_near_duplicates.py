"""Near-duplicate pairs against exact Jaccard similarity computed in plain Python."""

import random
from collections import defaultdict

from tripleloom import jobs
from tripleloom.sources.documents import readable_texts
from tripleloom.sources.tables import read_table


def shingles(text, width=5):
    words = text.lower().split()
    if len(words) < width:
        return None
    return {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}


def exact_pairs(texts):
    sets = {rid: s for rid, t in texts if (s := shingles(t)) is not None}
    index = defaultdict(list)
    for rid, s in sets.items():
        for sh in s:
            index[sh].append(rid)
    candidates = set()
    for ids in index.values():
        ids = sorted(ids)
        if len(ids) > 1:
            for i, a in enumerate(ids):
                for b in ids[i + 1:]:
                    candidates.add((a, b))
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in candidates}


def test_pairs_match_exact_jaccard(spark, sf001):
    texts = [(r.report_id, r.text) for r in readable_texts(read_table(spark, sf001, "reports")).collect()]
    truth = exact_pairs(texts)
    got = {(r.report_a, r.report_b): r.jaccard for r in jobs.near_duplicate_reports(spark, sf001).collect()}
    must = {p for p, j in truth.items() if j >= 0.9}
    assert must <= set(got), sorted(must - set(got))[:5]
    for p, j in got.items():
        assert p[0] < p[1]
        assert truth.get(p, 0.0) >= 0.7
        assert abs(j - truth[p]) < 1e-9
