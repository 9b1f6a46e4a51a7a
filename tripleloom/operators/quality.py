"""Quality checks and profiles over extracted triples.

* ``check_conformance`` labels triples against the document's resolved schema.
* ``verify_grounding`` tests that subject and object occur in the source text.
* ``canonicalize_entities`` maps spelling variants to one name per class.
* ``entity_components`` finds connected components of the entity graph by
  iterative min-label propagation, cutting lineage with checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.functions.text import fold
from tripleloom.operators.joins import bounded_broadcast
from tripleloom.session import checkpoint_dir

NUMERIC_XSD = ["xsd:float", "xsd:double", "xsd:decimal", "xsd:integer"]
LITERAL_PREFIX = "xsd:"
QUANTITY = "QuantitativeValue"
ANY_TYPE = "owl:Thing"


def check_conformance(triples: DataFrame, slices: DataFrame) -> DataFrame:
    """The verdict on every triple: ``report_id, chunk_pos, triple_pos, predicate, verdict``."""
    return label_conformance(triples, slices).select("report_id", "chunk_pos", "triple_pos", "predicate", "verdict")


def label_conformance(triples: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``verdict``: ``unknown_class``, ``predicate_not_allowed``, ``range_mismatch`` or ``ok``.

    The schema is folded to one row per (document, class) holding a map from
    predicate to its target types, so each triple needs a single join.
    """
    per_pred = slices.filter(F.col("property_name").isNotNull()).groupBy(
        "report_id", "class_name", "property_name").agg(
        F.collect_set("target_type").alias("types"),
        F.max(F.col("target_type").isNull().cast("int")).alias("any_null"))
    per_pred = per_pred.select("report_id", "class_name", "property_name",
                               F.struct("types", (F.col("any_null") == 1).alias("any_null")).alias("t"))
    per_class = slices.select("report_id", "class_name").distinct().join(
        per_pred.groupBy("report_id", "class_name").agg(
            F.map_from_entries(F.collect_list(F.struct("property_name", "t"))).alias("preds")),
        ["report_id", "class_name"], "left")
    # Both sides may stem from the same outlines, so the schema's columns get names of their own.
    schema = per_class.select(F.col("report_id").alias("_report"), F.col("class_name").alias("_cls"), "preds",
                              F.lit(True).alias("_known"))
    j = triples.join(schema, (F.col("report_id") == F.col("_report")) & (F.col("subject_class") == F.col("_cls")), "left")
    pred = F.try_element_at(F.col("preds"), F.col("predicate"))

    def accepts(t: Column) -> Column:
        return ((t == ANY_TYPE) | (t == F.col("object_class"))
                | ((t == QUANTITY) & F.col("value").isNotNull() & F.col("object_class").isin(NUMERIC_XSD)))

    ok_range = pred["any_null"] | F.exists(pred["types"], accepts)
    verdict = (F.when(F.col("_known").isNull(), "unknown_class")
               .when(pred.isNull(), "predicate_not_allowed")
               .when(~F.coalesce(ok_range, F.lit(False)), "range_mismatch")
               .otherwise("ok"))
    return j.select(*triples.columns, verdict.alias("verdict"))


def verify_grounding(triples: DataFrame, chunk_texts: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """Mark triples whose subject and object (or an alias of them) occur in the chunk text.

    Triples are grouped per chunk before meeting the text, so each chunk's
    text is folded and joined once, not once per triple.
    """
    aliases = (entity_aliases.select("entity_id", fold(F.col("alias")).alias("a"))
               .groupBy("entity_id").agg(F.collect_set("a").alias("names")))
    aliases = bounded_broadcast(aliases)
    t = triples.select("report_id", "chunk_pos", "triple_pos", "subject", "object")
    sa = aliases.select(F.col("entity_id").alias("subject"), F.col("names").alias("_sa"))
    oa = aliases.select(F.col("entity_id").alias("object"), F.col("names").alias("_oa"))
    t = t.join(sa, "subject", "left").join(oa, "object", "left")
    empty = F.array().cast("array<string>")
    t = t.select("report_id", "chunk_pos", "triple_pos",
                 F.array_union(F.array(fold(F.col("subject"))), F.coalesce("_sa", empty)).alias("sn"),
                 F.array_union(F.array(fold(F.col("object"))), F.coalesce("_oa", empty)).alias("on"))
    per_chunk = t.groupBy("report_id", "chunk_pos").agg(F.collect_list(F.struct("triple_pos", "sn", "on")).alias("_t"))
    texts = chunk_texts.select("report_id", "chunk_pos", fold(F.col("text")).alias("_text"))
    j = per_chunk.join(texts, ["report_id", "chunk_pos"], "left")

    def occurs(names: Column) -> Column:
        return F.coalesce(F.exists(names, lambda n: (n != "") & F.contains(F.col("_text"), n)), F.lit(False))

    e = j.select("report_id", "chunk_pos", "_text", F.explode("_t").alias("t"))
    e = e.select("report_id", "chunk_pos", F.col("t.triple_pos").alias("triple_pos"),
                 occurs(F.col("t.sn")).alias("subject_found"), occurs(F.col("t.on")).alias("object_found"))
    return e.withColumn("grounded", F.col("subject_found") & F.col("object_found"))


def name_key(name: Column) -> Column:
    """NFKC-folded, lower-cased name with every character that is not a letter or digit removed."""
    return F.regexp_replace(fold(name), r"[^\p{L}\p{N}]", "")


def canonicalize_entities(triples: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """The canonical names of every triple: ``report_id, chunk_pos, triple_pos, subject, object``."""
    return with_canonical_names(triples, entity_aliases).select("report_id", "chunk_pos", "triple_pos", "subject", "object")


def with_canonical_names(triples: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """Replace subject and object spellings by one canonical name per (class, key).

    The lexicon wins (smallest entity id among aliases with the same key);
    otherwise the commonest spelling of the key across all subjects and
    objects, ties to the smallest.  Literal objects (``xsd:*`` or quantities)
    and names with an empty key are kept as written.
    """
    literal = F.col("object_class").startswith(LITERAL_PREFIX) | (F.col("object_class") == QUANTITY)
    t = triples.withColumn("_lit", F.coalesce(literal, F.lit(False)))
    t = t.withColumn("_sk", name_key(F.col("subject"))).withColumn("_ok", name_key(F.col("object")))
    occ = (t.select(F.col("subject_class").alias("cls"), F.col("_sk").alias("key"), F.col("subject").alias("name"))
           .unionByName(t.filter(~F.col("_lit")).select(F.col("object_class").alias("cls"), F.col("_ok").alias("key"),
                                                         F.col("object").alias("name"))))
    counts = occ.groupBy("cls", "key", "name").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("cls", "key").agg(F.min(F.struct((-F.col("n")).alias("neg"), "name")).alias("_b"))
    lex = (entity_aliases.select(name_key(F.col("alias")).alias("key"), "entity_id")
           .groupBy("key").agg(F.min("entity_id").alias("_lex")))
    canon = top.join(bounded_broadcast(lex), "key", "left").select(
        "cls", "key", F.coalesce("_lex", F.col("_b.name")).alias("canon"))
    cs = canon.select(F.col("cls").alias("subject_class"), F.col("key").alias("_sk"), F.col("canon").alias("_cs"))
    co = canon.select(F.col("cls").alias("object_class"), F.col("key").alias("_ok"), F.col("canon").alias("_co"))
    j = t.join(cs, ["subject_class", "_sk"], "left").join(co, ["object_class", "_ok"], "left")
    subj = F.when((F.col("_sk") != "") & F.col("_cs").isNotNull(), F.col("_cs")).otherwise(F.col("subject"))
    obj = F.when(~F.col("_lit") & (F.col("_ok") != "") & F.col("_co").isNotNull(), F.col("_co")).otherwise(F.col("object"))
    names = {"subject": subj, "object": obj}
    return j.select(*(names.get(c, F.col(c)).alias(c) for c in triples.columns))


def predicate_profile(triples: DataFrame) -> DataFrame:
    """Triples per (predicate, subject class, object class) with distinct reports and subjects."""
    return triples.groupBy("predicate", "subject_class", "object_class").agg(
        F.count(F.lit(1)).alias("triples"), F.count_distinct("report_id").alias("reports"),
        F.count_distinct("subject").alias("subjects"), F.count("value").alias("with_value"),
        F.avg("confidence").alias("mean_confidence"))


def unknown_units(rule_measurements: DataFrame, model_triples: DataFrame, unit_aliases: DataFrame) -> DataFrame:
    """Unit spellings the unit table does not know, from rule and model triples."""
    rules = rule_measurements.filter(F.col("unit_known") == F.lit(False)).select(
        F.lit("rules").alias("source"), "unit", "report_id")
    known = (unit_aliases.select(F.col("alias").alias("unit"))
             .unionByName(unit_aliases.select("unit")).distinct())
    model = (model_triples.filter(F.col("unit").isNotNull()).select(F.lit("model").alias("source"), "unit", "report_id")
             .join(bounded_broadcast(known), "unit", "left_anti"))
    both = rules.unionByName(model)
    return both.groupBy("source", "unit").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("report_id").alias("reports"))


def _node(name: str, cls: str) -> Column:
    return F.struct(F.col(name).alias("entity"), F.col(cls).alias("entity_class"))


def entity_components(relations: DataFrame) -> DataFrame:
    """Connected components of the entity graph built from entity-to-entity triples.

    Nodes are ``(entity, entity_class)``; every node starts labelled with
    itself.  Each round every node takes the smallest label among itself and
    its neighbours, then jumps to its label's label (pointer jumping), so a
    chain of length d settles in about log2(d) rounds instead of d.  Each
    step is a join and a min-aggregation (map-side combined, so a hub entity
    costs one partial row per task); labels are checkpointed each round so
    the plan stays short.  The loop runs until no label changes.
    """
    spark = relations.sparkSession
    checkpoint_dir(spark)
    edges = relations.select(_node("subject", "subject_class").alias("u"), _node("object", "object_class").alias("v"))
    edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = edges.select(F.col("u").alias("n")).distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        msgs = edges.join(labels.select(F.col("n").alias("u"), F.col("label")), "u").select(F.col("v").alias("n"), "label")
        hop = labels.unionByName(msgs).groupBy("n").agg(F.min("label").alias("label"))
        jump = hop.join(hop.select(F.col("n").alias("label"), F.col("label").alias("_ll")), "label", "left")
        new = jump.select("n", F.least("label", F.coalesce("_ll", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "n").filter(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label")
    return out.select(F.col("n.entity").alias("entity"), F.col("n.entity_class").alias("entity_class"),
                      F.col("label.entity").alias("component"), "size")
