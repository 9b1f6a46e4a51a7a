"""Fact history, formulations, class sources and refreshed results against plain Python on the odd tables."""

from collections import defaultdict

import pytest

from tripleloom import jobs
from tripleloom.plans.recorded import recorded_model_run
from tripleloom.plans.refresh import refresh_results
from tripleloom.sources.tables import Tables

FACT = ("subject", "subject_class", "predicate", "object", "object_class", "unit", "value")


def versions(reports):
    """Reports of each document, oldest version first."""
    found = defaultdict(list)
    for r in sorted(reports, key=lambda r: (r.object_generation, r.updated_at, r.report_id)):
        found[r.document_uri if (r.document_uri or "").strip() else f"doc:{r.report_id}"].append(r.report_id)
    return found


def test_fact_history(spark, odd):
    readable = {r.report_id for r in jobs.route_documents(spark, odd).filter("text is not null").collect()}
    facts = defaultdict(set)
    for r in jobs.score_confidence(spark, odd).collect():
        facts[r.report_id].add(tuple(r[c] for c in FACT))
    expected = []
    for uri, ids in versions(Tables(spark, odd).reports.collect()).items():
        ids = [i for i in ids if i in readable] if not uri.startswith("doc:") else []
        for fact in {f for i in ids for f in facts[i]}:
            run = []
            for i in [*ids, None]:
                if i is not None and fact in facts[i]:
                    run.append(i)
                elif run:
                    expected.append((uri, *fact, run[0], i, len(run)))
                    run = []
    found = [tuple(r) for r in jobs.fact_history(spark, odd).collect()]
    assert len(found) > 100 and any(r[-2] for r in found) and sorted(found, key=repr) == sorted(expected, key=repr)


def test_formulations(spark, odd):
    current = {ids[-1] for ids in versions(Tables(spark, odd).reports.collect()).values()}
    names, numbers, tests = defaultdict(set), defaultdict(list), set()
    rows = [(r, None) for r in jobs.extract_relations(spark, odd).collect()] + [(r, r.base_unit) for r in jobs.normalize_units(spark, odd).collect()]
    for r, unit in rows:
        if r.report_id in current:
            key = (r.report_id, r.subject if r.subject_class == "LapShearTest" else r.subject_class, r.predicate)
            tests |= {key[:2]} if r.subject_class == "LapShearTest" else set()
            names[key].add(r.object)
            if unit == ("MegaPA" if r.predicate == "hasAdhesionStrength" else "Cel"):
                numbers[key].append(r.base_value)
    found = {(r.report_id, r.test): tuple(r[2:]) for r in jobs.formulation_results(spark, odd).collect()}
    assert set(found) == tests and len(tests) > 20
    for (i, test), row in found.items():
        syn = "PolymerSynthesis"
        assert row == (sorted(names[i, test, "testedOn"]), sorted(names[i, test, "hasFailureMode"]), sorted(numbers[i, test, "hasAdhesionStrength"]),
                       sorted(numbers[i, test, "testedAtTemperature"]), sorted(names[i, syn, "hasSolvent"]), sorted(names[i, syn, "hasCatalyst"]),
                       sorted(names[i, syn, "yieldsProduct"]), sorted(numbers[i, syn, "hasTemperature"]))


def test_class_sources(spark, odd):
    t = Tables(spark, odd)
    calls = t.reviewed_outlines.selectExpr("report_id as response_id", "report_id", "'outline' as stage", "cast(null as int) as chunk_pos", "1 as attempt",
                                           "reviewed_at as requested_at", "0 as latency_ms", "response", "cast(null as string) as error")
    reviewed = {r.report_id: set(r.primary_classes) for r in recorded_model_run(calls, t.reports).outlines.collect() if not r.error}
    model = {r.report_id: set(r.primary_classes or []) for r in jobs.validate_outlines(spark, odd).collect()}
    texts = {r.report_id for r in jobs.route_documents(spark, odd).collect() if (r.text or "").strip()}
    rules = defaultdict(set)
    for r in jobs.detect_classes(spark, odd).collect():
        rules[r.report_id].add(r.class_name)
    expected = defaultdict(lambda: [0, 0, 0])
    for i in set(reviewed) & set(model) & texts:
        for source, given in (("model", model[i]), ("rules", rules[i])):
            for c in given | reviewed[i]:
                expected[source, c][0 if c in given & reviewed[i] else 1 if c in given else 2] += 1
    found = {(r.source, r.class_name): r for r in jobs.class_source_quality(spark, odd).collect()}
    assert {k: [r.agreed, r.extra, r.missed] for k, r in found.items()} == expected and len(found) > 8
    for r in found.values():
        assert r.precision == (r.agreed / (r.agreed + r.extra) if r.agreed + r.extra else None)
        assert r.recall == (r.agreed / (r.agreed + r.missed) if r.agreed + r.missed else None)
