"""Test results beside the formulations they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TEST, SYNTHESIS = "LapShearTest", "PolymerSynthesis"
#: Base units in which strengths and temperatures are given.
STRENGTH, TEMPERATURE = "MegaPA", "Cel"


def _names(predicate: str) -> Column:
    return F.array_sort(F.collect_set(F.when(F.col("predicate") == predicate, F.col("object"))))


def _numbers(predicate: str, unit: str) -> Column:
    return F.array_sort(F.collect_list(F.when((F.col("predicate") == predicate) & (F.col("base_unit") == unit), F.col("base_value"))))


def formulation_results(relations: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row per report and lap shear test: what was tested, the results, and the syntheses of the same report.

    ``relations`` give names, ``measurements`` (with ``base_value`` and ``base_unit``) numbers.  Names are listed
    once, numbers once per triple, both ascending; numbers in a unit of another kind are left out.  Lists without
    elements are empty.
    """
    columns = ("report_id", "subject", "subject_class", "predicate", "object")
    rows = relations.select(*columns, F.lit(None).cast("double").alias("base_value"), F.lit(None).cast("string").alias("base_unit")).unionByName(
        measurements.select(*columns, "base_value", "base_unit"))
    tests = rows.filter(F.col("subject_class") == TEST).groupBy("report_id", F.col("subject").alias("test")).agg(
        _names("testedOn").alias("substrates"), _names("hasFailureMode").alias("failure_modes"),
        _numbers("hasAdhesionStrength", STRENGTH).alias("strengths"), _numbers("testedAtTemperature", TEMPERATURE).alias("test_temperatures"))
    syntheses = rows.filter(F.col("subject_class") == SYNTHESIS).groupBy("report_id").agg(
        _names("hasSolvent").alias("solvents"), _names("hasCatalyst").alias("catalysts"), _names("yieldsProduct").alias("products"),
        _numbers("hasTemperature", TEMPERATURE).alias("synthesis_temperatures"))
    joined = tests.join(syntheses, "report_id", "left")
    return joined.select(*tests.columns, *(F.coalesce(c, F.array().cast(syntheses.schema[c].dataType)).alias(c) for c in syntheses.columns[1:]))
