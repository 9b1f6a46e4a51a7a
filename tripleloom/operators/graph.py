"""The knowledge graph: distinct facts of the current reports, and quantities on which they disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripleloom.operators.joins import bounded_broadcast
from tripleloom.operators.quality import with_canonical_names
from tripleloom.operators.reports import current_versions
from tripleloom.sources.documents import has_text

FACT = ["subject", "subject_class", "predicate", "object", "object_class", "unit", "value"]
#: Base values that differ by less than this share of the larger one agree.
TOLERANCE = 0.001


def current_reports(reports: DataFrame) -> DataFrame:
    """``report_id`` of the newest version per URI, and of every report without a URI."""
    inline = reports.filter(~F.coalesce(has_text(F.col("document_uri")), F.lit(False))).select("report_id")
    return current_versions(reports).select("report_id").union(inline)


def build_knowledge_graph(stamped: DataFrame, reports: DataFrame, entity_aliases: DataFrame,
                          unit_aliases: DataFrame) -> DataFrame:
    """One row per distinct fact that a current report states, with its evidence.

    Names are made canonical over the triples of all reports, so a name does
    not change when a report is superseded.  ``confidence`` is the chance that
    at least one of the chunks stating the fact is right.  Repeats within a
    chunk are folded first, map-side, so a fact found everywhere stays cheap.
    """
    named = with_canonical_names(stamped, entity_aliases).join(current_reports(reports), "report_id", "left_semi")
    units = bounded_broadcast(unit_aliases.select(F.col("alias").alias("_alias"), F.col("unit").alias("_unit")))
    named = named.join(units, F.col("unit") == F.col("_alias"), "left").withColumn("unit", F.coalesce("_unit", "unit"))
    per_chunk = named.groupBy(*FACT, "report_id", "chunk_pos", "source_file").agg(
        F.count("*").alias("_n"), F.max("confidence").alias("_w"))
    return per_chunk.groupBy(*FACT).agg(
        F.sum("_n").alias("mentions"), F.count_distinct("report_id").alias("reports"),
        (1 - F.product(1 - F.col("_w"))).alias("confidence"), F.array_sort(F.collect_set("source_file")).alias("sources"))


def conflicting_measurements(facts: DataFrame, unit_aliases: DataFrame) -> DataFrame:
    """Quantities whose facts give different values once converted to base units.

    A unit without a conversion is its own base unit.  The same value in
    another unit is no conflict.
    """
    units = unit_aliases.groupBy("unit").agg(F.min(F.struct("alias", "base_unit", "factor", "offset")).alias("_u"))
    j = facts.filter("value is not null and unit is not null").join(bounded_broadcast(units), "unit", "left")
    base = j.select("subject", "subject_class", "predicate", F.coalesce("_u.base_unit", "unit").alias("base_unit"),
                    F.coalesce(F.col("value") * F.col("_u.factor") + F.col("_u.offset"), "value").alias("_v"), "sources")
    groups = base.groupBy("subject", "subject_class", "predicate", "base_unit").agg(
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"), F.count("*").alias("facts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"))
    return groups.filter(F.col("max_value") - F.col("min_value") > TOLERANCE * F.greatest(F.abs("min_value"), F.abs("max_value")))
