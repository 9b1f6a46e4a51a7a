"""Sinks: parquet tables and JSON event folders written below a given folder.

Every writer writes a complete table to a path the caller names (normally a
fresh path from :func:`tripleloom.session.fresh_path`) and returns the table
read back, so downstream steps and callers see exactly what was stored and
the lineage of the computation is cut at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripleloom.operators.triples import TRIPLE_FIELDS


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (which must not exist) and read it back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def extraction_events(results: DataFrame) -> DataFrame:
    """One JSON output event per document: source file, classes, ordered triples, errors.

    Null fields are written as JSON ``null`` (``ignoreNullFields`` off), and
    status and chunk counts are left out, as an output event carries only
    what a consumer needs.
    """
    triple = F.transform("extracted_triples", lambda t: F.struct(*(t[n].alias(n) for n in TRIPLE_FIELDS)))
    event = F.struct(F.col("source_file"), F.col("primary_classes"), triple.alias("extracted_triples"),
                     F.col("errors"))
    return results.select("report_id", F.to_json(event, {"ignoreNullFields": "false"}).alias("event"))


def write_extraction_events(results: DataFrame, path: str) -> DataFrame:
    """Write one event per document as JSON lines to the folder ``path``; returns the written events.

    Each line is ``{"report_id": .., "event": "<json>"}`` so a consumer can
    key on the document; the event text itself is the published payload.
    """
    events = extraction_events(results)
    events.write.mode("errorifexists").json(path)
    return results.sparkSession.read.schema("report_id bigint, event string").json(path)
