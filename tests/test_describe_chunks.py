"""Section descriptions against TF-IDF computed in plain Python."""

import math
from collections import Counter

import pytest
import regex

from tripleloom.operators import sections as sections_module
from tripleloom.operators.sections import describe_chunks, segment_sections
from tripleloom.plans.native import partitioned_texts
from tripleloom.sources.tables import read_table


@pytest.mark.parametrize("frequent", [sections_module.FREQUENT_TERMS, 20])
def test_top_terms_match_plain_tf_idf(spark, sf001, monkeypatch, frequent):
    monkeypatch.setattr(sections_module, "FREQUENT_TERMS", frequent)
    sections = segment_sections(partitioned_texts(read_table(spark, sf001, "reports")))
    secs = sections.collect()
    tfs = {(s.report_id, s.chunk_pos): Counter(regex.findall(r"\p{L}{2,}", s.text.lower())) for s in secs}
    df = Counter(t for tf in tfs.values() for t in tf)
    n = len(secs)
    got = {(r.report_id, r.chunk_pos): (r.description, list(r.terms)) for r in describe_chunks(sections).collect()}
    assert len(got) == n
    for s in secs:
        tf = tfs[(s.report_id, s.chunk_pos)]
        ranked = sorted(tf, key=lambda t: (-(tf[t] * math.log(n / df[t])), t))[:5]
        desc = f"{s.heading}: {', '.join(ranked)}" if ranked else s.heading
        assert got[(s.report_id, s.chunk_pos)] == (desc, ranked)
