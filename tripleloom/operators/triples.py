"""Extraction answers: validation, provenance, error ledger and per-document results.

An extraction answer is ``{"triples": [...]}`` for one chunk.  A chunk's
triples are accepted or refused together: one invalid triple fails the chunk,
and the failure becomes an error row instead of stopping other chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripleloom.functions import jsonx as J

TRIPLE_FIELDS = ["subject", "subject_class", "predicate", "object", "object_class",
                 "confidence", "unit", "value", "chunk_id", "source_file"]
TRIPLE_TYPE = ("struct<subject:string,subject_class:string,predicate:string,object:string,"
               "object_class:string,confidence:double,unit:string,value:double,chunk_id:string,"
               "source_file:string>")
REQUIRED_STRINGS = ["subject", "subject_class", "predicate", "object", "object_class"]
OPTIONAL_STRINGS = ["unit", "chunk_id", "source_file"]
EMPTY_OUTLINE_MESSAGE = "No chunks available for extraction."


def _null_or_string(v: Column) -> Column:
    return v.isNull() | J.is_json_null(v) | J.is_string(v)


def _is_valid_triple(t: Column) -> Column:
    ok = J.is_object(t)
    for name in REQUIRED_STRINGS:
        ok = ok & J.is_string(J.field(t, name))
    for name in OPTIONAL_STRINGS:
        ok = ok & _null_or_string(J.field(t, name))
    conf = J.field(t, "confidence")
    conf_val = J.lax_double(conf)
    ok = ok & (conf.isNull() | F.coalesce(conf_val.between(0.0, 1.0), F.lit(False)))
    val = J.field(t, "value")
    ok = ok & (val.isNull() | J.is_json_null(val) | J.lax_double(val).isNotNull())
    return F.coalesce(ok, F.lit(False))


def _typed_triple(t: Column) -> Column:
    conf = J.field(t, "confidence")
    return F.struct(
        *(J.as_string(J.field(t, n)).alias(n) for n in REQUIRED_STRINGS),
        F.when(conf.isNull(), F.lit(1.0)).otherwise(J.lax_double(conf)).alias("confidence"),
        J.as_string(J.field(t, "unit")).alias("unit"),
        J.lax_double(J.field(t, "value")).alias("value"),
        J.as_string(J.field(t, "chunk_id")).alias("chunk_id"),
        J.as_string(J.field(t, "source_file")).alias("source_file"),
    )


def judge_chunk_answers(final_calls: DataFrame, chunks: DataFrame) -> DataFrame:
    """Judge the final extraction answer of every outlined chunk.

    Returns one row per chunk of ``chunks`` (``report_id, chunk_pos, chunk_id,
    document_uri``) with ``valid``, ``cause`` for refused chunks and
    ``triples``: the typed triple list of a valid answer, in answer order.
    A chunk without any answer is refused.
    """
    ext = final_calls.filter(F.col("stage") == "extract").select("report_id", "chunk_pos", "failed", "error", "response")
    real = chunks.filter(~F.col("empty_outline")).select("report_id", "chunk_pos", "chunk_id", "document_uri")
    j = real.join(ext, ["report_id", "chunk_pos"], "left")
    v = J.strict_parse_json(F.col("response"))
    j = j.withColumn("_v", v)
    tv = J.field(F.col("_v"), "triples")
    items = F.try_variant_get(F.col("_v"), "$.triples", "array<variant>")
    j = j.withColumn("_items", F.when(tv.isNull(), F.array().cast("array<variant>")).otherwise(items))
    all_ok = F.coalesce(F.forall("_items", _is_valid_triple), F.lit(False))
    answered = F.col("failed").isNotNull()
    valid = answered & ~F.col("failed") & J.is_object(F.col("_v")) & all_ok
    cause = (F.when(~answered, F.lit("no answer was recorded"))
             .when(F.col("failed"), F.coalesce(F.col("error"), F.lit("no response")))
             .when(F.col("_v").isNull(), F.lit("answer is not valid JSON"))
             .when(~J.is_object(F.col("_v")), F.lit("answer is not a JSON object"))
             .otherwise(F.lit("answer does not match the triple schema")))
    return j.select(
        "report_id", "chunk_pos", "chunk_id", "document_uri", valid.alias("valid"),
        F.when(~valid, cause).alias("cause"),
        F.when(valid, F.transform("_items", _typed_triple)).alias("triples"),
    )


def validate_triples(judged: DataFrame) -> DataFrame:
    """One row per triple of each valid chunk answer, values as the answer gave them."""
    e = judged.filter("valid").select("report_id", "chunk_pos",
                                      F.posexplode("triples").alias("triple_pos", "t"))
    return e.select("report_id", "chunk_pos", F.col("triple_pos").cast("int").alias("triple_pos"),
                    *(F.col("t")[n].alias(n) for n in TRIPLE_FIELDS))


def stamp_provenance(triples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Overwrite each triple's ``chunk_id`` and ``source_file`` with the true chunk and document."""
    truth = chunks.filter(~F.col("empty_outline")).select(
        "report_id", "chunk_pos", F.col("chunk_id").alias("_cid"), F.col("document_uri").alias("_uri"))
    j = triples.join(truth, ["report_id", "chunk_pos"], "inner")
    return j.select("report_id", "chunk_pos", "triple_pos",
                    *(F.col(n) for n in TRIPLE_FIELDS[:8]),
                    F.col("_cid").alias("chunk_id"), F.col("_uri").alias("source_file"))


def error_ledger(outlines: DataFrame, chunks: DataFrame, judged: DataFrame) -> DataFrame:
    """Every stage's errors as one table, ordered per report by ``error_pos``.

    Outline failures come first, then a missing-chunks error, then refused
    chunks by position.  One failure never removes another report's rows.
    """
    outline = outlines.filter(F.col("error").isNotNull()).select(
        "report_id", F.lit(0).alias("_rank"), F.lit("outline").alias("stage"),
        F.lit(None).cast("int").alias("chunk_pos"), F.lit(None).cast("string").alias("chunk_id"),
        F.col("error").alias("message"))
    empty = chunks.filter("empty_outline").select(
        "report_id", F.lit(1).alias("_rank"), F.lit("chunks").alias("stage"),
        F.lit(None).cast("int").alias("chunk_pos"), F.lit(None).cast("string").alias("chunk_id"),
        F.lit(EMPTY_OUTLINE_MESSAGE).alias("message"))
    failed = judged.filter(~F.col("valid")).select(
        "report_id", F.lit(2).alias("_rank"), F.lit("extract").alias("stage"), "chunk_pos", "chunk_id",
        F.format_string("Failed to extract chunk %s: %s", F.col("chunk_id"), F.col("cause")).alias("message"))
    u = outline.unionByName(empty).unionByName(failed)
    w = Window.partitionBy("report_id").orderBy("_rank", "chunk_pos")
    return u.select("report_id", (F.row_number().over(w) - 1).cast("int").alias("error_pos"),
                    "stage", "chunk_pos", "chunk_id", "message")


def collect_triples(stamped: DataFrame) -> DataFrame:
    """Each report's triples as one ordered list: by chunk, then by answer position.

    Identical facts from several chunks stay as separate elements.
    """
    item = F.struct(F.col("chunk_pos").alias("_c"), F.col("triple_pos").alias("_t"),
                    *(F.col(n) for n in TRIPLE_FIELDS))
    g = stamped.groupBy("report_id").agg(F.array_sort(F.collect_list(item)).alias("_l"))
    out = F.transform("_l", lambda x: F.struct(*(x[n].alias(n) for n in TRIPLE_FIELDS)))
    return g.select("report_id", out.cast(f"array<{TRIPLE_TYPE}>").alias("extracted_triples"))


def summarize_documents(outlines: DataFrame, chunks: DataFrame, collected: DataFrame,
                        errors: DataFrame) -> DataFrame:
    """One result row per outlined report, with or without triples.

    ``status`` is always ``success`` (per-chunk failures are listed in
    ``errors``); ``chunks_processed`` counts outlined chunks, successful or not.
    """
    src = chunks.groupBy("report_id").agg(F.first("document_uri").alias("source_file"))
    errs = (errors.groupBy("report_id")
            .agg(F.array_sort(F.collect_list(F.struct("error_pos", "message"))).alias("_e"))
            .select("report_id", F.transform("_e", lambda x: x["message"]).alias("errors")))
    j = (outlines.select("report_id", "primary_classes", "chunks")
         .join(src, "report_id", "left")
         .join(collected, "report_id", "left")
         .join(errs, "report_id", "left"))
    return j.select(
        "report_id", F.lit("success").alias("status"), "source_file", "primary_classes",
        F.coalesce(F.size("chunks"), F.lit(0)).cast("bigint").alias("chunks_processed"),
        F.coalesce("extracted_triples", F.array().cast(f"array<{TRIPLE_TYPE}>")).alias("extracted_triples"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
    )


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def run_report(results: DataFrame, errors: DataFrame) -> DataFrame:
    """Counts of one extraction run: documents, classes, chunks, triples and errors by stage.

    Results and errors are stacked into one narrow table so a single global
    aggregation (partial per task, one final row) produces every count.
    """
    r = results.select(
        F.lit(True).alias("_doc"),
        F.size("extracted_triples").alias("_n_triples"),
        F.coalesce(F.size("primary_classes"), F.lit(0)).alias("_n_classes"),
        F.col("chunks_processed").alias("_n_chunks"),
        F.lit(None).cast("string").alias("_stage"))
    e = errors.select(F.lit(False).alias("_doc"), F.lit(None).cast("int").alias("_n_triples"),
                      F.lit(None).cast("int").alias("_n_classes"),
                      F.lit(None).cast("bigint").alias("_n_chunks"), F.col("stage").alias("_stage"))
    u = r.unionByName(e)
    return u.agg(
        F.count_if("_doc").alias("documents"),
        F.count_if(F.col("_n_triples") > 0).alias("documents_with_triples"),
        _total("_n_classes").alias("classes"),
        _total("_n_chunks").alias("chunks"),
        _total("_n_triples").alias("triples"),
        F.count_if(F.col("_stage") == "outline").alias("outline_errors"),
        F.count_if(F.col("_stage") == "chunks").alias("empty_outlines"),
        F.count_if(F.col("_stage") == "extract").alias("chunk_errors"),
    )
