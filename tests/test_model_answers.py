"""Rules for model answers on made-up reports: triple validation, outline fallback and schema tiers."""

import json

import pytest

from tripleloom.operators.outlines import apply_outline_fallback, explode_chunks, validate_outlines
from tripleloom.operators.schema import document_classes, group_class_schemas, resolve_slices
from tripleloom.operators.triples import error_ledger, judge_chunk_answers, stamp_provenance, validate_triples

CALLS = ("report_id bigint, stage string, chunk_pos int, attempts int, failed boolean, response string, "
         "error string")
REPORTS = "report_id bigint, document_uri string"


def run_answers(spark, outline, extracts):
    """Replay one report's made-up outline answer and chunk answers through validation."""
    rows = [(1, "outline", None, 1, outline is None, outline, None if outline else "boom")]
    rows += [(1, "extract", i, 1, a is None, a, None if a else "rate limited") for i, a in enumerate(extracts)]
    calls = spark.createDataFrame(rows, CALLS)
    reports = spark.createDataFrame([(1, "gs://peel-lab/run 7.pdf")], REPORTS)
    fallback = apply_outline_fallback(validate_outlines(calls))
    chunks = explode_chunks(fallback, reports)
    judged = judge_chunk_answers(calls, chunks)
    stamped = stamp_provenance(validate_triples(judged), chunks)
    return fallback, chunks, stamped, error_ledger(fallback, chunks, judged)


OUTLINE = json.dumps({"primary_classes": ["AdhesiveJoint", "Substrate"],
                      "chunks": [{"chunk_id": "s-a", "page_range": "4", "description": "Scope"},
                                 {"chunk_id": "s-b", "page_range": "6-9", "description": "Peel results"}]})


def triple(**kw):
    t = {"subject": "Joint 12", "subject_class": "AdhesiveJoint", "predicate": "bonds", "object": "oak", "object_class": "Substrate"}
    t.update(kw)
    return t


def test_full_triple_kept_and_provenance_overwritten(spark):
    t = triple(subject="Bond line 3", predicate="hasThickness", object="0.2", object_class="QuantitativeValue",
               confidence=0.61, unit="mm", value=0.2, chunk_id="made up", source_file="memo.doc")
    _, _, stamped, errors = run_answers(spark, OUTLINE, [json.dumps({"triples": [t]}), json.dumps({})])
    rows = stamped.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.confidence, r.unit, r.value) == (0.61, "mm", 0.2)
    assert (r.chunk_id, r.source_file) == ("s-a", "gs://peel-lab/run 7.pdf")
    assert errors.count() == 0


def test_defaults_and_bounds(spark):
    answers = [json.dumps({"triples": [triple(predicate="hasLotNumber", object="L-77",
                                              object_class="xsd:string")]}),
               json.dumps({"triples": [triple(confidence=7)]})]
    _, _, stamped, errors = run_answers(spark, OUTLINE, answers)
    r = stamped.collect()
    assert len(r) == 1 and r[0].confidence == 1.0 and r[0].unit is None and r[0].value is None
    msgs = [e.message for e in errors.collect()]
    assert msgs == [m for m in msgs if m.startswith("Failed to extract chunk s-b: ")] and len(msgs) == 1


@pytest.mark.parametrize("conf,ok", [(0, True), (1, True), ("0.5", True), (-0.1, False), (None, False)])
def test_confidence_rules(spark, conf, ok):
    t = triple()
    t["confidence"] = conf
    _, _, stamped, errors = run_answers(spark, OUTLINE, [json.dumps({"triples": [triple(), t]}),
                                                          json.dumps({"triples": []})])
    assert (stamped.count() == 2) == ok
    assert (errors.count() == 0) == ok


def test_failed_outline_falls_back(spark):
    fallback, chunks, stamped, errors = run_answers(spark, None, [json.dumps({"triples": [triple()]})])
    f = fallback.collect()[0]
    assert f.primary_classes == ["DocumentSection"]
    assert [(c.chunk_id, c.page_range, c.description) for c in f.chunks] == [("chunk-001", "all",
                                                                              "Full document content")]
    assert stamped.count() == 1
    assert errors.collect()[0].message.startswith("Holistic Planner error: ")


def test_empty_outline_has_no_chunks_and_one_error(spark):
    empty = json.dumps({"primary_classes": ["Substrate"], "chunks": []})
    _, chunks, stamped, errors = run_answers(spark, empty, [])
    assert chunks.collect()[0].empty_outline
    assert stamped.count() == 0
    assert [e.message for e in errors.collect()] == ["No chunks available for extraction."]


def outlines_of(spark, classes):
    return spark.createDataFrame([(1, classes, None)], "report_id bigint, primary_classes array<string>, error string")


def test_registry_tier(spark):
    slices = resolve_slices(document_classes(outlines_of(spark, ["PolymerSynthesis", "LapShearTest"])))
    preds = {(r.class_name, r.property_name) for r in slices.collect()}
    assert ("PolymerSynthesis", "hasReactant") in preds and ("LapShearTest", "hasAdhesionStrength") in preds
    assert {r.tier for r in slices.collect()} == {"registry"}


def test_unknown_class_gets_generic_predicates(spark):
    slices = resolve_slices(document_classes(outlines_of(spark, ["BasaltFibre"])))
    assert "hasProperty" in {r.property_name for r in slices.collect()}


def test_table_tier_wins_and_range_class_is_the_type(spark):
    table = spark.createDataFrame([("CorkPanel", "hasGrain", "xsd:string", "GrainScale")],
                                  "class_name string, property_name string, property_type string, range_class string")
    slices = resolve_slices(document_classes(outlines_of(spark, ["CorkPanel", "PolymerSynthesis"])),
                            None, table)
    rows = slices.collect()
    # The table tier answers for the whole document: the registry class is dropped.
    assert {(r.tier, r.class_name, r.property_name, r.target_type) for r in rows} == {
        ("table", "CorkPanel", "hasGrain", "GrainScale")}
    schemas = group_class_schemas(slices).collect()
    assert schemas[0].allowed_predicates == ["hasGrain"]
