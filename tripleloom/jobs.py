"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder of parquet tables (``reports.parquet``,
``upload_events.parquet``, ...).  Every job reads whole tables and leaves the
action (show, write, count) to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripleloom.operators import calls as C
from tripleloom.operators import deliveries as DL
from tripleloom.operators import formulations as FO
from tripleloom.operators import graph as G
from tripleloom.operators import history as H
from tripleloom.operators import quality as Q
from tripleloom.operators import rdf
from tripleloom.operators import reports as RP
from tripleloom.operators import rules as R
from tripleloom.operators import schema as S
from tripleloom.operators import sections as SC
from tripleloom.plans.native import native_run, partitioned_texts
from tripleloom.plans.recorded import recorded_model_run
from tripleloom.sources import documents as D
from tripleloom.sources import events as E
from tripleloom.sources import ontology as OG
from tripleloom.sources import requests as RQ
from tripleloom.session import fresh_path
from tripleloom.sources.sinks import write_table, write_extraction_events
from tripleloom.plans import arrivals as A
from tripleloom.plans import backlog as B
from tripleloom.plans import extraction as X
from tripleloom.plans import refresh as RF
from tripleloom.plans import reprocess as RE
from tripleloom.sources.tables import Tables


# --- sources -------------------------------------------------------------

def triage_upload_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return E.triage_upload_events(t.upload_events).select(
        "message_id", "delivery_attempt", "received_at", "disposition", "reason", "document_uri")


def decode_upload_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return E.decode_upload_events(t.upload_events).select(
        "message_id", "delivery_attempt", "received_at", "bucket", "name", "decode_error")


def normalize_requests(spark: SparkSession, base: str) -> DataFrame:
    return RQ.normalize_requests(Tables(spark, base).extract_requests)


def route_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.route_documents(Tables(spark, base).reports)


def inline_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.inline_documents(Tables(spark, base).reports)


def read_ontology_table(spark: SparkSession, base: str) -> DataFrame:
    return OG.read_ontology_table(Tables(spark, base).ontology_rows)


def import_schema_answers(spark: SparkSession, base: str) -> DataFrame:
    return OG.import_schema_answers(Tables(spark, base).schema_answers)


# --- recorded model answers ----------------------------------------------

def _run(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return recorded_model_run(t.model_responses, t.reports)


def final_model_calls(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).final_calls


def model_call_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.model_call_stats(_run(spark, base).final_calls)


def validate_outlines(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).outlines


def outline_fallback(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).fallback


def explode_chunks(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).chunks


def validate_triples(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).triples


def stamp_provenance(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).stamped


def error_ledger(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).errors


def collect_triples(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).collected


def summarize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per-report results of the replayed run, written as a results table and read back."""
    return write_table(_run(spark, base).results, fresh_path(spark, "results"))


def extraction_run_report(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).report


# --- schema resolution -----------------------------------------------------

def _doc_classes(spark: SparkSession, base: str) -> DataFrame:
    return S.document_classes(_run(spark, base).fallback)


def slice_ontology(spark: SparkSession, base: str) -> DataFrame:
    return S.slice_ontology(_doc_classes(spark, base), Tables(spark, base).ontology_rows)


def registry_schema(spark: SparkSession, base: str) -> DataFrame:
    return S.registry_schema(_doc_classes(spark, base))


def open_world_schema(spark: SparkSession, base: str) -> DataFrame:
    return S.open_world_schema(_doc_classes(spark, base))


def _slices(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.resolve_slices(_doc_classes(spark, base), t.schema_answers, t.ontology_rows)


def resolve_schema(spark: SparkSession, base: str) -> DataFrame:
    return _slices(spark, base).select(*S.SLICE_COLS)


def group_class_schemas(spark: SparkSession, base: str) -> DataFrame:
    return S.group_class_schemas(_slices(spark, base))


def render_schema_text(spark: SparkSession, base: str) -> DataFrame:
    return S.render_schema_text(S.group_class_schemas(_slices(spark, base)))


def attach_schema_text(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    run = _run(spark, base)
    return S.attach_schema(run.chunks, run.fallback, t.schema_answers, t.ontology_rows)


# --- rule-table extraction -------------------------------------------------

def _native(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return native_run(t.reports, t.entity_aliases, t.predicate_cues, t.unit_aliases)


def segment_sections(spark: SparkSession, base: str) -> DataFrame:
    return SC.segment_sections(partitioned_texts(Tables(spark, base).reports))


def detect_classes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.detect_classes(partitioned_texts(t.reports), t.class_terms)


def describe_chunks(spark: SparkSession, base: str) -> DataFrame:
    return SC.describe_chunks(SC.segment_sections(partitioned_texts(Tables(spark, base).reports)))


def select_chunk_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    chunks = _run(spark, base).chunks.filter(~F.col("empty_outline"))
    return SC.select_chunk_pages(chunks, D.route_documents(t.reports))


def link_entities(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).mentions.select(*R.MENTION_COLS)


def extract_relations(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).relations


def extract_literals(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).literals


def extract_measurements(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).measurements


def normalize_units(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).normalized


def score_confidence(spark: SparkSession, base: str) -> DataFrame:
    return _native(spark, base).scored


# --- deliveries ------------------------------------------------------------

def dedupe_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return DL.dedupe_deliveries(Tables(spark, base).upload_events)


def replay_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter table of failed, never-accepted messages, written and read back."""
    dead = DL.dead_letters(E.triage_upload_events(Tables(spark, base).upload_events))
    return write_table(dead, fresh_path(spark, "dead-letters"))


def late_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return DL.late_delivery_report(Tables(spark, base).upload_events)


def delivery_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return DL.delivery_latency_quantiles(Tables(spark, base).upload_events)


def distinct_objects_approx(spark: SparkSession, base: str) -> DataFrame:
    return DL.distinct_objects_approx(E.decode_upload_events(Tables(spark, base).upload_events))


def top_uploaded_objects(spark: SparkSession, base: str) -> DataFrame:
    return DL.top_uploaded_objects(E.triage_upload_events(Tables(spark, base).upload_events))


# --- report versions and duplicates ----------------------------------------

def current_report_versions(spark: SparkSession, base: str) -> DataFrame:
    return RP.merge_report_versions(spark, fresh_path(spark, "current-report-versions"), Tables(spark, base).reports)


def duplicate_report_contents(spark: SparkSession, base: str) -> DataFrame:
    return RP.duplicate_contents(D.readable_texts(Tables(spark, base).reports))


def near_duplicate_reports(spark: SparkSession, base: str) -> DataFrame:
    return RP.near_duplicate_pairs(partitioned_texts(Tables(spark, base).reports))


# --- quality ---------------------------------------------------------------

def check_conformance(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_conformance(_run(spark, base).stamped, _slices(spark, base))


def verify_grounding(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    pages = select_chunk_pages(spark, base)
    return Q.verify_grounding(_run(spark, base).stamped, pages, t.entity_aliases)


def canonicalize_entities(spark: SparkSession, base: str) -> DataFrame:
    return Q.canonicalize_entities(_run(spark, base).stamped, Tables(spark, base).entity_aliases)


def predicate_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.predicate_profile(_run(spark, base).stamped)


def unknown_units_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return Q.unknown_units(_native(spark, base).normalized, _run(spark, base).stamped, t.unit_aliases)


def entity_components(spark: SparkSession, base: str) -> DataFrame:
    return Q.entity_components(_native(spark, base).relations)


# --- end-to-end runs ---------------------------------------------------------

def outline_documents_native(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return X.outline_documents_native(partitioned_texts(t.reports), t.class_terms)


def extract_triples_native(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return X.extract_triples_native(t.reports, t.entity_aliases, t.predicate_cues, t.unit_aliases)


def batch_extract_native(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return X.batch_extract_native(t.reports, t.class_terms, t.entity_aliases, t.predicate_cues, t.unit_aliases,
                                  t.ontology_rows, t.schema_answers, fresh_path(spark, "native-run"))


def batch_extract_recorded_model(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return X.batch_extract_recorded_model(t.reports, t.model_responses, t.ontology_rows, t.schema_answers,
                                          fresh_path(spark, "model-run"))


def publish_extraction_events(spark: SparkSession, base: str) -> DataFrame:
    return write_extraction_events(_run(spark, base).results, fresh_path(spark, "events"))


def direct_request_extract(spark: SparkSession, base: str) -> DataFrame:
    """One result per accepted request; only the answers of documents that requests name are read."""
    t = Tables(spark, base)
    requests = RQ.normalize_requests(t.extract_requests)
    wanted = requests.filter("reject_reason is null").select("document_uri")
    documents = A.current_documents(t.reports.join(wanted, "document_uri", "left_semi"))
    run = recorded_model_run(t.model_responses.join(documents, "report_id", "left_semi"), documents)
    return X.direct_request_extract(requests, documents, run.results)


def extract_request_texts(spark: SparkSession, base: str) -> DataFrame:
    """Results of direct requests that carry the document itself as text."""
    t = Tables(spark, base)
    return X.extract_request_texts(RQ.normalize_requests(t.text_requests), t.reports, t.class_terms, t.entity_aliases,
                                   t.predicate_cues, t.unit_aliases)


def reprocess_failed_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Failed upload messages tried again, with the results of those that recover."""
    t = Tables(spark, base)
    return RE.reprocess_failed_uploads(t.failed_uploads, recorded_extract(t), fresh_path(spark, "reprocessed"))


def recorded_extract(t: Tables) -> A.Extract:
    """Results of arriving work from the logged model calls."""
    return lambda items: A.recorded_results(items, A.current_documents(t.reports), t.model_responses)


def extraction_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Current documents that the next extraction run must process."""
    return B.extraction_backlog(Tables(spark, base).reports, _run(spark, base))


def refresh_extraction_results(spark: SparkSession, base: str) -> DataFrame:
    """The results table after its backlog was extracted with the rule tables."""
    t = Tables(spark, base)

    def extract(reports: DataFrame) -> DataFrame:
        return X.batch_extract_native(reports, t.class_terms, t.entity_aliases, t.predicate_cues, t.unit_aliases, None, None,
                                      fresh_path(spark, "refreshed"))

    return RF.refresh_results(t.reports, _run(spark, base), extract, fresh_path(spark, "results-table"))


# --- what reports say --------------------------------------------------------

def fact_history(spark: SparkSession, base: str) -> DataFrame:
    """When each document began and ceased to state a fact, over all its stored versions."""
    run = _native(spark, base)
    return H.fact_history(Tables(spark, base).reports, run.texts.select("report_id"), run.scored)


def formulation_results(spark: SparkSession, base: str) -> DataFrame:
    """Each lap shear test of the current reports with its results and the syntheses described there."""
    run, current = _native(spark, base), G.current_reports(Tables(spark, base).reports)
    return FO.formulation_results(run.relations.join(current, "report_id", "left_semi"), run.normalized.join(current, "report_id", "left_semi"))


def class_source_quality(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of the model's and the rule tables' classes with the reviewers', on the same reports."""
    from tripleloom.operators import classifier as CL
    t = Tables(spark, base)
    reviewed, labels = CL.reviewed_labels(t.reviewed_outlines)
    outlines, texts = _run(spark, base).outlines, _written_texts(spark, base)
    measured = write_table(reviewed.join(outlines, "report_id", "left_semi").join(texts, "report_id", "left_semi"), fresh_path(spark, "measured"))
    sources = {"model": CL.outline_labels(outlines), "rules": R.detect_classes(texts.join(measured, "report_id", "left_semi"), t.class_terms)}
    return CL.class_source_quality(labels, sources, measured)


# --- knowledge graph ---------------------------------------------------------

def build_knowledge_graph(spark: SparkSession, base: str) -> DataFrame:
    """The graph table of all current reports, written and read back."""
    t = Tables(spark, base)
    facts = G.build_knowledge_graph(_run(spark, base).stamped, t.reports, t.entity_aliases, t.unit_aliases)
    return write_table(facts, fresh_path(spark, "knowledge-graph"))


def conflicting_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Quantities for which the knowledge graph holds different values."""
    return G.conflicting_measurements(build_knowledge_graph(spark, base), Tables(spark, base).unit_aliases)


def export_rdf_graph(spark: SparkSession, base: str) -> DataFrame:
    """The knowledge graph written as N-Triples files, with the lines of every fact."""
    statements = rdf.fact_statements(build_knowledge_graph(spark, base))
    rdf.write_ntriples(statements, fresh_path(spark, "knowledge-graph-rdf"))
    return statements


# --- model requests ----------------------------------------------------------

def build_model_requests(spark: SparkSession, base: str) -> DataFrame:
    """Outline requests for every report and extraction requests for every outlined chunk."""
    from tripleloom.operators.prompts import build_model_requests as build
    t = Tables(spark, base)
    chunks = _run(spark, base).chunks.filter(~F.col("empty_outline"))
    schema_text = S.render_schema_text(S.group_class_schemas(_slices(spark, base)))
    return build(t.reports, chunks, schema_text)


# --- learned classes -----------------------------------------------------------

def _written_texts(spark: SparkSession, base: str) -> DataFrame:
    return partitioned_texts(Tables(spark, base).reports).filter(D.has_text(F.col("text")))


def learned_class_detector(spark: SparkSession, base: str) -> DataFrame:
    """Classes predicted for reports without a reviewed outline, and for held-out reviewed ones."""
    from tripleloom.operators import classifier as CL
    return CL.detect_reviewed_classes(_written_texts(spark, base), Tables(spark, base).reviewed_outlines,
                                      fresh_path(spark, "class-detector"))


def class_detector_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out micro precision, recall and F1 of the learned class detector."""
    from tripleloom.operators import classifier as CL
    _, labels = CL.reviewed_labels(Tables(spark, base).reviewed_outlines)
    return CL.evaluate_class_detector(_written_texts(spark, base), labels)
