"""What the stored versions of a document say, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripleloom.operators.graph import FACT
from tripleloom.operators.reports import VERSION_ORDER
from tripleloom.sources.documents import has_text


def fact_history(reports: DataFrame, readable: DataFrame, facts: DataFrame) -> DataFrame:
    """When each document began and ceased to state a fact: one row per unbroken run of versions that state it.

    ``readable`` holds the ``report_id`` of versions whose text is known; others say nothing about facts and are
    passed over.  ``facts`` are triples by ``report_id``.  A run has its first version (``from_report_id``), its
    length (``versions``), and the next version, which lacks the fact (``until_report_id``, null if there is none).
    Only ids are sorted by version, so a document with very many versions stays cheap.
    """
    versions = reports.filter(has_text(F.col("document_uri"))).select("document_uri", *VERSION_ORDER).join(readable, "report_id", "left_semi")
    in_order = Window.partitionBy("document_uri").orderBy(*VERSION_ORDER)
    versions = versions.select("document_uri", "report_id", F.row_number().over(in_order).alias("_n"), F.lead("report_id").over(in_order).alias("_next"))
    stated = facts.select("report_id", *FACT).distinct().join(versions, "report_id")
    # Within a run, a version's number and its place among those that state the fact grow alike.
    place = F.row_number().over(Window.partitionBy("document_uri", *FACT).orderBy("_n"))
    runs = stated.withColumn("_run", F.col("_n") - place).groupBy("document_uri", *FACT, "_run").agg(
        F.min_by("report_id", "_n").alias("from_report_id"), F.max(F.struct("_n", "_next")).alias("_last"), F.count("*").alias("versions"))
    return runs.select("document_uri", *FACT, "from_report_id", F.col("_last._next").alias("until_report_id"), "versions")
