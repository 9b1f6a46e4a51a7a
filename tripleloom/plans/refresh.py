"""A results table that keeps up with the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tripleloom.operators.reports import VERSION_ORDER
from tripleloom.operators.triples import TRIPLE_TYPE
from tripleloom.plans.backlog import document_states
from tripleloom.plans.recorded import ModelRun
from tripleloom.sources.buckets import MergedTable

RESULT = ("source_file", "primary_classes", "chunks_processed", "extracted_triples", "errors")
COLUMNS = f"""document_uri string, object_generation bigint, updated_at timestamp_ntz, report_id bigint, state string,
    source_file string, primary_classes array<string>, chunks_processed bigint, extracted_triples array<{TRIPLE_TYPE}>, errors array<string>"""


def refresh_results(reports: DataFrame, run: ModelRun, extract: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Merge the current version of every document into the table in ``folder``, and return its rows.

    A document that the logged model calls leave new, changed, failed or incomplete is extracted anew by
    ``extract``, which gets its report and returns a result row; ``state`` says why.  Any other keeps the result
    of the calls, with the state ``kept``.  A document has one row, that of the newest version met so far, so
    nothing of a superseded version stays, whatever the order in which reports arrive.  Versions that the table
    already has are left alone: a run that stopped can be repeated, and one without new reports extracts nothing.
    """
    table = MergedTable(reports.sparkSession, f"{folder.rstrip('/')}/results", StructType.fromDDL(COLUMNS), ("document_uri",))
    documents = document_states(reports, run).drop("failed_chunks")
    held = table.read(documents).select("document_uri", F.struct(*VERSION_ORDER).alias("_held"))
    due = documents.join(held, "document_uri", "left").filter(F.col("_held").isNull() | (F.struct(*VERSION_ORDER) > F.col("_held"))).drop("_held")
    backlog = due.filter("state is not null")
    anew = extract(reports.join(backlog, "report_id", "left_semi"))
    merged = backlog.join(anew.select("report_id", *RESULT), "report_id").unionByName(
        due.filter("state is null").withColumn("state", F.lit("kept")).join(run.results.select("report_id", *RESULT), "report_id"))
    table.merge(merged)
    return table.read().select("report_id", "state", *RESULT)
