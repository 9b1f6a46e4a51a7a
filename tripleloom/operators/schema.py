"""Schema resolution: which part of the ontology guides extraction for each document.

Three tiers answer in order of preference -- recorded schema-service answers,
the ontology table, the built-in registry -- and the first tier that yields any
row wins the whole document.  Slices stay long (one row per class and
property, with position columns) until they are folded per class and rendered
as the text block a prompt embeds.

The registry is a fixed literal.  Lookups into it are map lookups evaluated
inside each task (no join, no shuffle); lookups into the ontology table and
service answers are joins that broadcast the lookup side only behind a
measured row bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripleloom.operators.joins import bounded_broadcast
from tripleloom.sources.ontology import import_schema_answers, read_ontology_table

# The built-in class registry, in registry order: class -> [(predicate, target type)].
REGISTRY = [
    ("PolymerSynthesis", [("hasReactant", "ChemicalCompound"), ("hasCatalyst", "ChemicalCompound"),
                          ("hasTemperature", "QuantitativeValue"), ("hasSolvent", "ChemicalCompound"),
                          ("yieldsProduct", "PolymerBlend"), ("hasFormulation", "Formulation")]),
    ("LapShearTest", [("testedOn", "Substrate"), ("hasAdhesionStrength", "QuantitativeValue"),
                      ("hasFailureMode", "FailureMode"), ("testedAtTemperature", "QuantitativeValue"),
                      ("hasDisplacementRate", "QuantitativeValue")]),
    ("ChemicalCompound", [("hasMolecularWeight", "QuantitativeValue"), ("hasCASNumber", "xsd:string"),
                          ("hasPurity", "QuantitativeValue"), ("hasSmiles", "xsd:string")]),
    ("Material", [("hasProperty", "MaterialProperty"), ("hasConstituent", "ChemicalCompound"),
                  ("hasDensity", "QuantitativeValue"), ("hasGlassTransitionTemp", "QuantitativeValue")]),
]
# Predicates given to a class the registry does not know, in order; subClassOf has no type.
GENERIC_PREDICATES = [("hasProperty", "xsd:string"), ("hasValue", "QuantitativeValue"),
                      ("relatedTo", "owl:Thing"), ("partOf", "owl:Thing"), ("subClassOf", None)]
GENERIC_DESCRIPTION = "Domain entity of type "
DEFAULT_TYPE = "owl:Thing"
HEADER = "=== DYNAMIC ONTOLOGY SCHEMA SLICE ==="
FOOTER = "=" * 37

SLICE_COLS = ["report_id", "tier", "class_pos", "class_name", "property_pos", "property_name", "target_type"]


def _props(pairs) -> Column:
    return F.array(*(F.struct(F.lit(p).alias("property_name"), F.lit(t).cast("string").alias("target_type"))
                     for p, t in pairs))


def _registry_map() -> Column:
    kv = []
    for cls, pairs in REGISTRY:
        kv += [F.lit(cls), _props(pairs)]
    return F.create_map(*kv)


def _registry_rows() -> Column:
    """The whole registry as an array of (class_pos, class_name, properties)."""
    return F.array(*(F.struct(F.lit(i).alias("class_pos"), F.lit(c).alias("class_name"), _props(p).alias("props"))
                     for i, (c, p) in enumerate(REGISTRY)))


def document_classes(outlines: DataFrame) -> DataFrame:
    """``report_id, class_list, class_pos, class_name`` from outline class lists.

    Later repeats of a class are removed before numbering; a document with an
    empty list keeps one row with null position and class.
    """
    lists = outlines.select("report_id", F.array_distinct(F.coalesce("primary_classes", F.array().cast("array<string>")))
                            .alias("class_list"))
    e = lists.select("report_id", "class_list", F.posexplode_outer("class_list").alias("class_pos", "class_name"))
    return e.withColumn("class_pos", F.col("class_pos").cast("int"))


def registry_schema(doc_classes: DataFrame) -> DataFrame:
    """Registry rows for the known classes of each document; no class at all gets the whole registry."""
    known = doc_classes.filter(F.col("class_name").isNotNull()).select(
        "report_id", "class_pos", "class_name", F.element_at(_registry_map(), F.col("class_name")).alias("props"))
    known = known.filter(F.col("props").isNotNull())
    empty = (doc_classes.filter(F.col("class_name").isNull())
             .select("report_id", F.inline(_registry_rows())))
    both = known.unionByName(empty)
    e = both.select("report_id", "class_pos", "class_name", F.posexplode("props").alias("property_pos", "p"))
    return e.select("report_id", F.lit("registry").alias("tier"), F.col("class_pos").cast("int"), "class_name",
                    F.col("property_pos").cast("int").alias("property_pos"),
                    F.col("p.property_name").alias("property_name"), F.col("p.target_type").alias("target_type"))


def open_world_schema(doc_classes: DataFrame) -> DataFrame:
    """The generic predicates for every document class the registry lacks (case-sensitive)."""
    names = [c for c, _ in REGISTRY]
    unknown = doc_classes.filter(F.col("class_name").isNotNull() & ~F.col("class_name").isin(names))
    e = unknown.select("report_id", "class_pos", "class_name",
                       F.posexplode(_props(GENERIC_PREDICATES)).alias("property_pos", "p"))
    return e.select("report_id", F.lit("registry").alias("tier"), "class_pos", "class_name",
                    F.col("property_pos").cast("int").alias("property_pos"),
                    F.col("p.property_name").alias("property_name"), F.col("p.target_type").alias("target_type"),
                    F.concat(F.lit(GENERIC_DESCRIPTION), F.col("class_name")).alias("description"))


def slice_ontology(doc_classes: DataFrame, ontology_rows: DataFrame) -> DataFrame:
    """Ontology-table rows of each document's classes (exact, case-sensitive match)."""
    typed = read_ontology_table(ontology_rows)
    dc = doc_classes.filter(F.col("class_name").isNotNull()).select("report_id", "class_pos", "class_name")
    j = dc.join(bounded_broadcast(typed), "class_name")
    return j.select("report_id", F.lit("table").alias("tier"), "class_pos", "class_name", "property_pos",
                    "property_name", "target_type")


def service_schema(doc_classes: DataFrame, schema_answers: DataFrame) -> DataFrame:
    """Rows of the latest usable recorded answer whose request equals the document's class list.

    Answers are matched on the whole ordered list; among several, the latest
    ``answered_at`` wins, ties to the larger ``answer_id``.  The chosen
    answer's rows are used as given, including classes nobody asked for.
    """
    rows = import_schema_answers(schema_answers)
    usable = rows.select("answer_id").distinct()
    answers = (schema_answers.join(usable, "answer_id", "left_semi")
               .select("answer_id", "answered_at", F.to_json("requested_classes").alias("_key")))
    w = Window.partitionBy("_key").orderBy(F.col("answered_at").desc(), F.col("answer_id").desc())
    latest = answers.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("_key", "answer_id")
    latest_rows = latest.join(rows, "answer_id")
    docs = doc_classes.select("report_id", F.to_json("class_list").alias("_key")).distinct()
    j = docs.join(bounded_broadcast(latest_rows), "_key")
    return j.select("report_id", F.lit("service").alias("tier"), "class_pos", "class_name", "property_pos",
                    "property_name", "target_type", "description")


def resolve_slices(doc_classes: DataFrame, schema_answers: DataFrame | None = None,
                   ontology_rows: DataFrame | None = None) -> DataFrame:
    """Per document, the rows of the first tier that gives any: service, table, registry.

    A tier whose source is ``None`` is skipped.  The table tier is consulted
    only for non-empty class lists; a class unknown to a winning table tier is
    dropped even when the registry knows it.  Carries ``description``.

    Documents with the same class list share one resolution.
    """
    keyed = doc_classes.withColumn("_list", F.to_json("class_list"))
    lists = keyed.select(F.col("_list").alias("report_id"), "class_list", "class_pos", "class_name").distinct()
    found = _first_tier(lists, schema_answers, ontology_rows).withColumnRenamed("report_id", "_list")
    return keyed.select("report_id", "_list").distinct().join(found, "_list").drop("_list")


def _first_tier(doc_classes: DataFrame, schema_answers: DataFrame | None, ontology_rows: DataFrame | None) -> DataFrame:
    tiers = []
    if schema_answers is not None:
        tiers.append(service_schema(doc_classes, schema_answers))
    if ontology_rows is not None:
        non_empty = doc_classes.filter(F.size("class_list") > 0)
        tiers.append(slice_ontology(non_empty, ontology_rows).withColumn("description", F.lit(None).cast("string")))
    tiers.append(registry_schema(doc_classes).withColumn("description", F.lit(None).cast("string")))
    tiers.append(open_world_schema(doc_classes))
    u = tiers[0]
    for t in tiers[1:]:
        u = u.unionByName(t)
    rank = F.when(F.col("tier") == "service", 0).when(F.col("tier") == "table", 1).otherwise(2)
    u = u.withColumn("_rank", rank)
    w = Window.partitionBy("report_id")
    return (u.withColumn("_best", F.min("_rank").over(w)).filter(F.col("_rank") == F.col("_best"))
            .drop("_rank", "_best"))


def group_class_schemas(slices: DataFrame) -> DataFrame:
    """One row per document class: ordered predicate list and predicate-to-type map.

    Repeated predicates stay repeated in the list; in the map, the type at the
    highest position wins.  Null predicate names are left out.
    """
    entry = F.struct("property_pos", "property_name", "target_type")
    g = slices.groupBy("report_id", "class_pos").agg(
        F.first("class_name").alias("class_name"),
        F.max("description").alias("description"),
        F.array_sort(F.collect_list(F.when(F.col("property_name").isNotNull(), entry))).alias("_e"))
    names = F.transform("_e", lambda e: e["property_name"])
    keys = F.array_distinct(names)
    types = F.transform(keys, lambda k: F.element_at(F.filter("_e", lambda e: e["property_name"] == k), -1)["target_type"])
    return g.select("report_id", F.col("class_pos").cast("int"), "class_name", "description",
                    names.alias("allowed_predicates"), F.map_from_arrays(keys, types).alias("property_types"))


def render_schema_text(class_schemas: DataFrame) -> DataFrame:
    """Render each document's classes, by position, as the plain-text schema block."""
    def pred_line(p: Column) -> Column:
        t = F.coalesce(F.try_element_at(F.col("property_types"), p), F.lit(DEFAULT_TYPE))
        return F.concat(F.lit("    - "), p, F.lit(" -> "), t)

    lines = F.concat(
        F.array(F.concat(F.lit("Class: "), F.col("class_name"))),
        F.when(F.col("description").isNotNull(),
               F.array(F.concat(F.lit("  Description: "), F.col("description")))).otherwise(F.array().cast("array<string>")),
        F.array(F.lit("  Allowed Predicates & Target Types:")),
        F.transform("allowed_predicates", pred_line),
    )
    per_class = class_schemas.select("report_id", "class_pos", lines.alias("_lines"))
    g = per_class.groupBy("report_id").agg(F.array_sort(F.collect_list(F.struct("class_pos", "_lines"))).alias("_c"))
    body = F.flatten(F.transform("_c", lambda c: c["_lines"]))
    text = F.array_join(F.concat(F.array(F.lit(HEADER)), body, F.array(F.lit(FOOTER))), "\n")
    return g.select("report_id", text.alias("schema_text"))


def schema_text_for(outlines: DataFrame, schema_answers: DataFrame | None, ontology_rows: DataFrame | None) -> DataFrame:
    """``report_id, schema_text`` for outlined documents, through every step above."""
    dc = document_classes(outlines)
    return render_schema_text(group_class_schemas(resolve_slices(dc, schema_answers, ontology_rows)))


def attach_schema(chunks: DataFrame, outlines: DataFrame, schema_answers: DataFrame | None = None,
                  ontology_rows: DataFrame | None = None) -> DataFrame:
    """Share each document's schema text across its chunks.

    Documents left without any schema row are resolved again with an empty
    class list, which the registry always answers.
    """
    return chunks.join(schema_texts(outlines, resolve_slices(document_classes(outlines), schema_answers, ontology_rows)),
                       "report_id", "left")


def schema_texts(outlines: DataFrame, slices: DataFrame) -> DataFrame:
    """``report_id, schema_text`` of every outlined document, given its resolved slice."""
    texts = render_schema_text(group_class_schemas(slices))
    missing = outlines.join(texts, "report_id", "left_anti").select(
        "report_id", F.array().cast("array<string>").alias("primary_classes"))
    again = schema_text_for(missing, None, None)
    return texts.unionByName(again)
