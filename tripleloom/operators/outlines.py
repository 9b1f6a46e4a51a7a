"""Outlines: each document's ontology classes and ordered list of sections.

An outline answer is a JSON object ``{"primary_classes": [...], "chunks":
[{"chunk_id", "page_range", "description"}, ...]}``.  Validation is strict
(no surrounding prose or code fences, string fields must be strings); a
document whose outline failed falls back to one whole-document section so
extraction still runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.functions import jsonx as J
from tripleloom.sources.documents import document_uri_or_synthetic

CHUNK_TYPE = "array<struct<chunk_id:string,page_range:string,description:string>>"
OUTLINE_ERROR_PREFIX = "Holistic Planner error: "
FALLBACK_CLASS = "DocumentSection"
FALLBACK_CHUNK = ("chunk-001", "all", "Full document content")


def _is_chunk(c: Column) -> Column:
    return (J.is_object(c) & J.is_string(J.field(c, "chunk_id"))
            & J.is_string(J.field(c, "page_range")) & J.is_string(J.field(c, "description")))


def validate_outlines(final_calls: DataFrame) -> DataFrame:
    """Type the final outline answer of every document.

    Returns ``report_id, primary_classes, chunks, error``.  Valid answers keep
    their lists in order, repeats included; failed or invalid answers have
    null lists and an error beginning ``Holistic Planner error: ``.
    """
    o = final_calls.filter(F.col("stage") == "outline")
    v = J.strict_parse_json(F.col("response"))
    o = o.select("report_id", "failed", "error", v.alias("_v"))
    classes = F.try_variant_get(F.col("_v"), "$.primary_classes", "array<variant>")
    chunks = F.try_variant_get(F.col("_v"), "$.chunks", "array<variant>")
    o = o.select("report_id", "failed", "error", "_v", classes.alias("_pc"), chunks.alias("_ch"))
    valid = (~F.col("failed") & J.is_object(F.col("_v"))
             & F.coalesce(F.forall("_pc", J.is_string), F.lit(False))
             & F.coalesce(F.forall("_ch", _is_chunk), F.lit(False)))
    typed_classes = F.transform("_pc", lambda x: F.try_variant_get(x, "$", "string"))
    typed_chunks = F.transform("_ch", lambda c: F.struct(
        J.as_string(J.field(c, "chunk_id")).alias("chunk_id"),
        J.as_string(J.field(c, "page_range")).alias("page_range"),
        J.as_string(J.field(c, "description")).alias("description")))
    cause = (F.when(F.col("failed"), F.coalesce(F.col("error"), F.lit("no response")))
             .when(F.col("_v").isNull(), F.lit("answer is not valid JSON"))
             .otherwise(F.lit("answer does not match the outline schema")))
    return o.select(
        "report_id",
        F.when(valid, typed_classes).alias("primary_classes"),
        F.when(valid, typed_chunks).cast(CHUNK_TYPE).alias("chunks"),
        F.when(~valid, F.concat(F.lit(OUTLINE_ERROR_PREFIX), cause)).alias("error"),
    )


def apply_outline_fallback(outlines: DataFrame) -> DataFrame:
    """Give each failed outline one whole-document chunk and the fallback class.

    Valid outlines pass unchanged, an empty chunk list included; the error of a
    failed outline is kept.
    """
    failed = F.col("error").isNotNull()
    chunk = F.struct(*(F.lit(v).alias(n) for v, n in zip(FALLBACK_CHUNK, ("chunk_id", "page_range", "description"))))
    return outlines.select(
        "report_id",
        F.when(failed, F.array(F.lit(FALLBACK_CLASS))).otherwise(F.col("primary_classes")).alias("primary_classes"),
        F.when(failed, F.array(chunk)).otherwise(F.col("chunks")).cast(CHUNK_TYPE).alias("chunks"),
        "error",
    )


def explode_chunks(outlines: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per outlined chunk, with its zero-based position and the document URI.

    A document whose outline lists no chunk keeps one row with null chunk
    fields and ``empty_outline`` true.  The URI is the report's, or
    ``doc:<report_id>`` for documents stored inline.
    """
    j = outlines.select("report_id", "chunks").join(reports.select("report_id", "document_uri"), "report_id", "left")
    uri = document_uri_or_synthetic(F.col("document_uri"), F.col("report_id"))
    e = j.select("report_id", uri.alias("document_uri"), F.posexplode_outer("chunks").alias("chunk_pos", "c"))
    return e.select(
        "report_id", F.col("chunk_pos").cast("int").alias("chunk_pos"),
        F.col("c.chunk_id").alias("chunk_id"), F.col("c.page_range").alias("page_range"),
        F.col("c.description").alias("description"), "document_uri",
        F.col("chunk_pos").isNull().alias("empty_outline"),
    )
