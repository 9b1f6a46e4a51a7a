"""What the next extraction run has to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripleloom.operators.reports import VERSION_ORDER
from tripleloom.plans.recorded import ModelRun
from tripleloom.sources.documents import document_uri_or_synthetic


def document_states(reports: DataFrame, run: ModelRun) -> DataFrame:
    """The current version of every document, with what is still to do: ``document_uri``, its version, ``state, failed_chunks``.

    A document is all versions stored under one URI; a report without a URI is
    a document of its own.  It is ``new`` if no version was ever outlined,
    ``changed`` if the current one was not, ``failed`` if its outline failed,
    and ``incomplete`` if some of its chunks failed; else its state is null.
    """
    outlined = run.outlines.select("report_id", F.col("error").isNotNull().alias("_failed"))
    versions = reports.select(document_uri_or_synthetic(F.col("document_uri"), F.col("report_id")).alias("document_uri"), *VERSION_ORDER)
    current = versions.join(outlined, "report_id", "left").groupBy("document_uri").agg(
        F.max_by(F.struct(*VERSION_ORDER, "_failed"), F.struct(*VERSION_ORDER)).alias("_c"),
        F.max(F.col("_failed").isNotNull()).alias("_ever"))
    failed = run.errors.filter("stage = 'extract'").groupBy("report_id").agg(
        F.array_sort(F.collect_list("chunk_pos")).alias("_chunks"))
    j = current.select("document_uri", "_ever", "_c.*").join(failed, "report_id", "left")
    state = (F.when(~F.col("_ever"), "new").when(F.col("_failed").isNull(), "changed").when(F.col("_failed"), "failed")
             .when(F.col("_chunks").isNotNull(), "incomplete"))
    return j.select("document_uri", *VERSION_ORDER, state.alias("state"), F.when(state == "incomplete", F.col("_chunks")).alias("failed_chunks"))


def extraction_backlog(reports: DataFrame, run: ModelRun) -> DataFrame:
    """Current documents that are new, changed, failed or incomplete: ``report_id, document_uri, state, failed_chunks``."""
    return document_states(reports, run).filter("state is not null").select("report_id", "document_uri", "state", "failed_chunks")
