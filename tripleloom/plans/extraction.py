"""End-to-end extraction runs over a corpus of reports.

Two backends give the same per-document result shape:

* **native** -- the rule tables: routing, heading segmentation, weighted
  class detection, schema resolution and rule-based triple extraction, all
  keyed on ``report_id`` so that after one hash exchange of the texts the
  per-report work is partition-local and rule tables join by broadcast;
* **recorded model** -- replayed model answers (outline per report,
  extraction per chunk), validated and stamped with provenance.

``batch_extract_*`` write the results, triples and errors tables below an
output folder and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripleloom.operators import quality as Q
from tripleloom.operators import rules as R
from tripleloom.operators import schema as S
from tripleloom.operators import sections as SC
from tripleloom.operators import triples as T
from tripleloom.operators.outlines import CHUNK_TYPE
from tripleloom.plans.native import NativeRun, native_run, text_run
from tripleloom.plans.recorded import recorded_model_run
from tripleloom.sources import documents as D
from tripleloom.sources.sinks import write_table

UNREADABLE_MESSAGE = "Document could not be read: %s"


def outline_documents_native(texts: DataFrame, class_terms: DataFrame, sections: DataFrame | None = None) -> DataFrame:
    """Outline every readable report from the rule tables, shaped like a model outline.

    ``texts`` is ``report_id, text`` (partitioned by report), ``sections``
    their sections where these exist already.  Returns ``report_id,
    primary_classes, chunks, error``: all classes with hits, best first (ties
    by name), and the heading sections in order, each with ``chunk_id``,
    ``page_range`` and a heading-plus-terms description.  ``error`` is always
    null: the rules cannot fail a document.
    """
    sections = SC.segment_sections(texts) if sections is None else sections
    desc = SC.describe_chunks(sections)
    chunk = F.struct(F.col("chunk_pos"), F.struct(
        F.col("chunk_id"), F.col("page_range"), F.col("description")).alias("c"))
    chunks = (sections.join(desc.select("report_id", "chunk_pos", "description"), ["report_id", "chunk_pos"], "left")
              .groupBy("report_id").agg(F.array_sort(F.collect_list(chunk)).alias("_c"))
              .select("report_id", F.transform("_c", lambda x: x["c"]).cast(CHUNK_TYPE).alias("chunks")))
    docs = texts.select("report_id")
    out = docs.join(ranked_classes(texts, class_terms), "report_id", "left").join(chunks, "report_id", "left")
    return out.select("report_id",
                      F.coalesce("primary_classes", F.array().cast("array<string>")).alias("primary_classes"),
                      F.coalesce("chunks", F.array().cast(CHUNK_TYPE)).alias("chunks"),
                      F.lit(None).cast("string").alias("error"))


def ranked_classes(texts: DataFrame, class_terms: DataFrame) -> DataFrame:
    """``report_id, primary_classes``: the classes of each text with hits, best first."""
    return (R.detect_classes(texts, class_terms).groupBy("report_id")
            .agg(F.array_sort(F.collect_list(F.struct("class_rank", "class_name"))).alias("_k"))
            .select("report_id", F.transform("_k", lambda x: x["class_name"]).alias("primary_classes")))


def stamped_rule_triples(run: NativeRun, reports: DataFrame) -> DataFrame:
    """Typed, scored and provenance-stamped rule triples of every section.

    They carry ``report_id, chunk_pos, triple_pos`` (order within the section:
    line, then predicate and object), the triple fields with unit codes
    normalised, ``score`` and the true ``chunk_id`` and ``source_file``.
    """
    w = Window.partitionBy("report_id", "chunk_pos").orderBy("line_pos", "predicate", "object", "subject")
    rows = run.scored.withColumn("triple_pos", (F.row_number().over(w) - 1).cast("int"))
    uri = reports.select("report_id", D.document_uri_or_synthetic(F.col("document_uri"), F.col("report_id"))
                         .alias("source_file"))
    sec = run.sections.select("report_id", "chunk_pos", "chunk_id")
    return rows.join(sec, ["report_id", "chunk_pos"]).join(uri, "report_id").select(
        "report_id", "chunk_pos", "triple_pos", *T.TRIPLE_FIELDS[:8], "chunk_id", "source_file", "score")


def extract_triples_native(reports: DataFrame, entity_aliases: DataFrame, predicate_cues: DataFrame,
                           unit_aliases: DataFrame) -> DataFrame:
    """``stamped_rule_triples`` of all readable reports."""
    return stamped_rule_triples(native_run(reports, entity_aliases, predicate_cues, unit_aliases), reports)


def _native_ledger(outlines: DataFrame) -> DataFrame:
    """One error for each report that the rules cannot read, or that has no section."""
    unread = F.col("unread").isNotNull()
    message = F.when(unread, F.format_string(UNREADABLE_MESSAGE, F.col("unread"))).otherwise(T.EMPTY_OUTLINE_MESSAGE)
    return outlines.filter(unread | (F.size("chunks") == 0)).select(
        "report_id", F.lit(0).alias("error_pos"), F.when(unread, "route").otherwise("chunks").alias("stage"),
        F.lit(None).cast("int").alias("chunk_pos"), F.lit(None).cast("string").alias("chunk_id"), message.alias("message"))


def _write_run(results: DataFrame, triples: DataFrame, errors: DataFrame, out_dir: str) -> DataFrame:
    base = out_dir.rstrip("/")
    write_table(triples, f"{base}/triples")
    write_table(errors, f"{base}/errors")
    return write_table(results, f"{base}/results")


def batch_extract_native(reports: DataFrame, class_terms: DataFrame, entity_aliases: DataFrame,
                         predicate_cues: DataFrame, unit_aliases: DataFrame, ontology_rows: DataFrame | None,
                         schema_answers: DataFrame | None, out_dir: str) -> DataFrame:
    """Run the rule-table extraction and write ``outlines``, ``triples``, ``errors`` and ``results`` below ``out_dir``.

    Every report gets a result.  One without text that the rules can read (a
    stored PDF, or a remote object whose text is not stored) has no classes,
    sections or triples, and an error that names its kind.  Triples carry a
    ``verdict`` against the document's resolved schema; none is dropped.

    Outlines and triples are written first and the later tables are built
    from what was written, so the rule pipeline runs once and each table's
    lineage starts at a stored table.  Returns the written results table.
    """
    base = out_dir.rstrip("/")
    run = native_run(reports, entity_aliases, predicate_cues, unit_aliases)
    routed = D.route_documents(reports, keep=("document_uri",)).select(
        "report_id", D.document_uri_or_synthetic(F.col("document_uri"), F.col("report_id")).alias("document_uri"),
        F.when(F.col("text").isNull(), F.col("kind")).alias("unread"))
    found = outline_documents_native(run.texts, class_terms, run.sections)
    outlines = write_table(routed.join(found, "report_id", "left").select(
        "report_id", "document_uri", "unread", F.coalesce("primary_classes", F.array().cast("array<string>")).alias("primary_classes"),
        F.coalesce("chunks", F.array().cast(CHUNK_TYPE)).alias("chunks"), "error"), f"{base}/outlines")
    slices = S.resolve_slices(S.document_classes(outlines), schema_answers, ontology_rows)
    triples = write_table(Q.label_conformance(stamped_rule_triples(run, reports), slices), f"{base}/triples")
    errors = write_table(_native_ledger(outlines), f"{base}/errors")
    results = T.summarize_documents(outlines, outlines, T.collect_triples(triples), errors)
    return write_table(results, f"{base}/results")


def recorded_extraction(reports: DataFrame, model_responses: DataFrame, ontology_rows: DataFrame | None = None,
                        schema_answers: DataFrame | None = None):
    """The replayed model run with each stamped triple labelled against its document's schema."""
    run = recorded_model_run(model_responses, reports)
    slices = S.resolve_slices(S.document_classes(run.fallback), schema_answers, ontology_rows)
    return run, Q.label_conformance(run.stamped, slices)


def batch_extract_recorded_model(reports: DataFrame, model_responses: DataFrame, ontology_rows: DataFrame,
                                 schema_answers: DataFrame, out_dir: str) -> DataFrame:
    """Replay recorded model answers and write ``results``, ``triples`` and ``errors`` below ``out_dir``.

    Triples carry a schema ``verdict``; returns the written results table.
    """
    run, checked = recorded_extraction(reports, model_responses, ontology_rows, schema_answers)
    return _write_run(run.results, checked, run.errors, out_dir)


def direct_request_extract(requests: DataFrame, reports: DataFrame, results: DataFrame) -> DataFrame:
    """One result row per accepted direct request (``normalize_requests`` output).

    The request's ``document_uri`` names a stored object; its newest version
    (by object generation, update time, id) is the report extracted.  A name
    with no stored report gets ``status = 'not_found'`` and empty lists.  The
    request side may repeat one hot URI many times: it meets a table with one
    row per URI, so the join never multiplies rows.
    """
    from tripleloom.operators.reports import current_versions

    accepted = requests.filter(F.col("reject_reason").isNull()).select("request_id", "document_uri")
    current = current_versions(reports).select("document_uri", "report_id")
    j = accepted.join(current, "document_uri", "left").join(results.drop("source_file"), "report_id", "left")
    status = (F.when(F.col("report_id").isNull(), F.lit("not_found"))
              .when(F.col("status").isNull(), F.lit("not_extracted")).otherwise(F.col("status")))
    return j.select(
        "request_id", "report_id", F.col("document_uri").alias("source_file"), status.alias("status"),
        F.coalesce("primary_classes", F.array().cast("array<string>")).alias("primary_classes"),
        F.coalesce("chunks_processed", F.lit(0).cast("bigint")).alias("chunks_processed"),
        F.coalesce("extracted_triples", F.array().cast(f"array<{T.TRIPLE_TYPE}>")).alias("extracted_triples"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))


def extract_request_texts(requests: DataFrame, reports: DataFrame, class_terms: DataFrame, entity_aliases: DataFrame,
                          predicate_cues: DataFrame, unit_aliases: DataFrame) -> DataFrame:
    """Extract the documents that direct requests carry as text; one result row per such request.

    ``requests`` is what ``normalize_requests`` gives.  An accepted URI that
    is neither a remote object nor that of a stored report is the document
    itself.  It is also the ``source_file`` of the result and of its triples,
    and joins them only at the end.
    """
    stored = reports.select("document_uri").filter("document_uri is not null").distinct()
    asked = requests.filter("reject_reason is null").filter(~F.col("document_uri").startswith("gs://"))
    texts = asked.join(stored, "document_uri", "left_anti").select(
        F.col("request_id").alias("report_id"), F.col("document_uri").alias("text")).repartition("report_id")
    run = text_run(texts, entity_aliases, predicate_cues, unit_aliases)
    sections = run.sections.groupBy("report_id").agg(F.count("*").alias("chunks_processed"))
    order = ["chunk_pos", "line_pos", *T.TRIPLE_FIELDS[:8], "chunk_id"]
    triples = run.rule_triples.join(run.sections.select("report_id", "chunk_pos", "chunk_id"), ["report_id", "chunk_pos"])
    triples = triples.groupBy("report_id").agg(F.array_sort(F.collect_list(F.struct(*order))).alias("_t"))
    j = (texts.join(ranked_classes(texts, class_terms), "report_id", "left").join(sections, "report_id", "left")
         .join(triples, "report_id", "left"))
    stamped = F.transform("_t", lambda t: F.struct(*(t[n].alias(n) for n in T.TRIPLE_FIELDS[:9]), F.col("text").alias("source_file")))
    none = F.array().cast("array<string>")
    return j.select(
        F.col("report_id").alias("request_id"), F.lit("success").alias("status"), F.col("text").alias("source_file"),
        F.coalesce("primary_classes", none).alias("primary_classes"),
        F.coalesce("chunks_processed", F.lit(0).cast("bigint")).alias("chunks_processed"),
        F.coalesce(stamped.cast(f"array<{T.TRIPLE_TYPE}>"), F.array().cast(f"array<{T.TRIPLE_TYPE}>")).alias("extracted_triples"),
        F.when(F.col("chunks_processed").isNull(), F.array(F.lit(T.EMPTY_OUTLINE_MESSAGE))).otherwise(none).alias("errors"))
