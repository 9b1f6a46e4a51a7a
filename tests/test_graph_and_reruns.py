"""The knowledge graph, its conflicts, the backlog and second tries, against plain Python on the odd tables."""

import json
import math
from collections import defaultdict

import pytest

from tripleloom import jobs
from tripleloom.operators.graph import conflicting_measurements
from tripleloom.sources.tables import Tables

FACT = ("subject", "subject_class", "predicate", "object", "object_class", "unit", "value")


def test_graph_holds_every_fact_of_current_reports(spark, odd):
    t = Tables(spark, odd)
    current = {r.report_id for r in jobs.current_report_versions(spark, odd).collect()}
    current |= {r.report_id for r in t.reports.select("report_id", "document_uri").collect() if not (r.document_uri or "").strip()}
    names = {(r.report_id, r.chunk_pos, r.triple_pos): r for r in jobs.canonicalize_entities(spark, odd).collect()}
    units = {r.alias: r.unit for r in t.unit_aliases.collect()}
    facts = defaultdict(list)
    for r in jobs.stamp_provenance(spark, odd).collect():
        if r.report_id in current:
            n = names[r.report_id, r.chunk_pos, r.triple_pos]
            facts[n.subject, r.subject_class, r.predicate, n.object, r.object_class, units.get(r.unit, r.unit), r.value].append(r)
    graph = {tuple(r[c] for c in FACT): r for r in jobs.build_knowledge_graph(spark, odd).collect()}
    assert set(graph) == set(facts) and len(graph) > 100
    for fact, rows in facts.items():
        best = defaultdict(float)
        for r in rows:
            best[r.report_id, r.chunk_pos] = max(best[r.report_id, r.chunk_pos], r.confidence)
        g = graph[fact]
        assert (g.mentions, g.reports, g.sources) == (len(rows), len({r.report_id for r in rows}), sorted({r.source_file for r in rows}))
        assert abs(g.confidence - 1 + math.prod(1 - w for w in best.values())) < 1e-9


def test_values_in_other_units_are_no_conflict(spark):
    units = spark.createDataFrame([("kg", "KG", "G", 1000.0, 0.0), ("g", "GR", "G", 1.0, 0.0)],
                                  "alias string, unit string, base_unit string, factor double, offset double")
    rows = [("a", "KG", 2.0), ("a", "GR", 2000.0), ("b", "KG", 2.0), ("b", "GR", 2100.0), ("c", "cups", 1.0), ("c", "cups", 3.0), ("d", None, 1.0)]
    facts = spark.createDataFrame([(s, "C", "p", u, v, [s, "x"]) for s, u, v in rows],
                                  "subject string, subject_class string, predicate string, unit string, value double, sources array<string>")
    found = {r.subject: tuple(r)[3:] for r in conflicting_measurements(facts, units).collect()}
    assert found == {"b": ("G", 2000.0, 2100.0, 2, ["b", "x"]), "c": ("cups", 1.0, 3.0, 2, ["c", "x"])}


def test_backlog_states(spark, odd):
    t = Tables(spark, odd)
    outlined = {r.report_id: r.error for r in jobs.validate_outlines(spark, odd).collect()}
    chunks = defaultdict(list)
    for r in jobs.error_ledger(spark, odd).filter("stage = 'extract'").collect():
        chunks[r.report_id].append(r.chunk_pos)
    documents = defaultdict(list)
    for r in t.reports.select("report_id", "document_uri", "object_generation", "updated_at").collect():
        uri = r.document_uri if (r.document_uri or "").strip() else f"doc:{r.report_id}"
        documents[uri].append((r.object_generation, r.updated_at, r.report_id))
    expected = {}
    for uri, versions in documents.items():
        now = max(versions)[2]
        state = ("new" if not any(v[2] in outlined for v in versions) else "changed" if now not in outlined
                 else "failed" if outlined[now] else "incomplete" if chunks[now] else None)
        if state:
            expected[now] = (uri, state, sorted(chunks[now]) if state == "incomplete" else None)
    assert {r.report_id: tuple(r)[1:] for r in jobs.extraction_backlog(spark, odd).collect()} == expected


def test_request_texts_are_their_own_source(spark, odd):
    stored = {r.document_uri for r in Tables(spark, odd).reports.select("document_uri").collect()}
    asked = {}
    for r in Tables(spark, odd).text_requests.collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            named = [body.get(k) for k in ("file_name", "document_uri") if isinstance(body.get(k), str) and body.get(k)]
            if named and not body.get("bucket_name") and not named[0].startswith("gs://") and named[0] not in stored:
                asked[r.request_id] = named[0]
    found = {r.request_id: r for r in jobs.extract_request_texts(spark, odd).collect()}
    assert {i: r.source_file for i, r in found.items()} == asked
    assert any(r.extracted_triples for r in found.values())
    for r in found.values():
        assert all(x.source_file == r.source_file and x.chunk_id for x in r.extracted_triples)
        assert bool(r.errors) == (r.chunks_processed == 0)
