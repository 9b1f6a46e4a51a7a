"""Ontology sources: the four-column ontology table and recorded schema-service answers.

Both are turned into the same long form, one row per (class, property) with a
position column that carries the order a prompt lists them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripleloom.functions import jsonx as J


def read_ontology_table(rows: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Typed property rows of an ontology table.

    ``target_type`` is ``range_class`` unless it is null or empty (a blank
    ``' '`` counts as a value), else ``property_type``.  ``property_pos``
    numbers each class's rows from 0 by property name, then target type with
    nulls last.  ``classes`` narrows the scan (pushed down as ``IN``); class
    names are case-sensitive.
    """
    if classes is not None:
        rows = rows.filter(F.col("class_name").isin(list(classes)))
    target = F.when(F.col("range_class").isNotNull() & (F.col("range_class") != ""),
                    F.col("range_class")).otherwise(F.col("property_type"))
    typed = rows.select("class_name", "property_name", target.alias("target_type"))
    w = Window.partitionBy("class_name").orderBy(F.col("property_name").asc(),
                                                 F.col("target_type").asc_nulls_last())
    return typed.withColumn("property_pos", (F.row_number().over(w) - 1).cast("int"))


ANSWER_SCHEMA = ("map<string, struct<class_name: string, description: string, "
                 "allowed_predicates: array<string>, property_types: map<string, string>>>")


def import_schema_answers(answers: DataFrame, json_col: str = "answer", id_col: str = "answer_id") -> DataFrame:
    """Flatten schema-service answers into ontology rows.

    An answer is a JSON object mapping class names to ``{class_name,
    allowed_predicates, property_types, description}``.  Unusable answers
    (null, non-JSON, ``{}``) give no rows.  ``class_pos`` follows the order of
    keys in the answer text; a class without predicates gives one row with a
    null property.  Classes are kept even if they were not requested.
    """
    v = J.strict_parse_json(F.col(json_col))
    usable = answers.filter(J.is_object(v) & (F.size(F.json_object_keys(F.col(json_col))) > 0))
    # Key order as written: json_object_keys reads the text, not the parsed value.
    classes = F.from_json(F.col(json_col), ANSWER_SCHEMA)
    p = usable.select(id_col, classes.alias("_m"),
                      F.posexplode(F.json_object_keys(F.col(json_col))).alias("class_pos", "class_name"))
    c = F.col("_m")[F.col("class_name")]
    p = p.select(id_col, F.col("class_pos").cast("int").alias("class_pos"), "class_name",
                 c["description"].alias("description"), c["property_types"].alias("_types"),
                 F.posexplode_outer(c["allowed_predicates"]).alias("property_pos", "property_name"))
    return p.select(id_col, "class_pos", "class_name", "description",
                    F.col("property_pos").cast("int").alias("property_pos"), "property_name",
                    F.try_element_at(F.col("_types"), F.col("property_name")).alias("target_type"))
