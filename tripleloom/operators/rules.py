"""Rule-table extraction: classes, entity mentions, relations, literals and measurements.

The rule tables (class terms, entity aliases, predicate cues, unit aliases)
are small, fixed dimension tables.  Lookups into them are equi-joins that
broadcast the rule side behind a measured row bound; unit spellings are
compiled into one pattern.

All per-line work is keyed by ``(report_id, chunk_pos, line_pos)``.  When the
input lines are hash-partitioned by ``report_id`` (as the native plan does
once, right after routing) every window and grouping below runs without a
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripleloom.functions.text import ALNUM, fold, py_regex_quote
from tripleloom.operators.joins import bounded_broadcast
from tripleloom.operators.terms import count_apart, find_places, find_terms

LINE_KEY = ["report_id", "chunk_pos", "line_pos"]
RULE_COLS = ["report_id", "chunk_pos", "line_pos", "subject", "subject_class", "predicate", "object",
             "object_class", "confidence", "unit", "value"]
MENTION_COLS = [*LINE_KEY, "start", "end", "surface", "entity_id", "entity_class"]
# Identifier names recognised without a lexicon: prefix -> entity class.
IDENTIFIER_CLASSES = [("Synthesis", "PolymerSynthesis"), ("Test", "LapShearTest"),
                      ("Material", "Material"), ("Blend", "PolymerBlend")]
IDENTIFIER = r"(?:Synthesis|Test|Material|Blend)_[0-9]++"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# --- classes -------------------------------------------------------------

def detect_classes(texts: DataFrame, class_terms: DataFrame) -> DataFrame:
    """Rank each text's classes by weighted term hits (``report_id, class_rank, class_name, score``).

    Texts and terms are NFKC-folded and lower-cased; a hit is a non-overlapping
    occurrence bounded by non-letters.  Each distinct (class, term) counts
    once, at its largest weight.  Ties rank by class name.
    """
    terms = (class_terms.select("class_name", fold(F.col("term")).alias("term"), "weight")
             .groupBy("class_name", "term").agg(F.max("weight").alias("weight")))
    by_term = terms.groupBy("term").agg(F.collect_list(F.struct("class_name", "weight")).alias("_classes"))
    found = find_terms(texts.select("report_id", fold(F.col("text")).alias("_t")), "_t", by_term.select("term"))
    hits = found.groupBy("report_id", "term").agg(F.collect_list("start").alias("_at"))
    hits = hits.select("report_id", "term", count_apart(F.col("_at"), F.char_length("term")).alias("_n"))
    scores = hits.join(bounded_broadcast(by_term), "term").select("report_id", "_n", F.inline("_classes"))
    per_class = scores.groupBy("report_id", "class_name").agg(F.sum(F.col("_n") * F.col("weight")).cast("bigint").alias("score"))
    hit = per_class.filter(F.col("score") > 0)
    w = Window.partitionBy("report_id").orderBy(F.col("score").desc(), F.col("class_name").asc())
    return hit.select("report_id", F.row_number().over(w).cast("int").alias("class_rank"), "class_name", "score")


# --- mentions ------------------------------------------------------------

def _alias_lexicon(entity_aliases: DataFrame) -> DataFrame:
    """One row per case-folded trimmed alias: ``term, entity_id, entity_class``."""
    a = entity_aliases.select(F.lower(_trim(F.col("alias"))).alias("term"), "entity_id", "entity_class")
    return a.filter("term != ''").groupBy("term").agg(F.min(F.struct("entity_id", "entity_class")).alias("e")).select("term", "e.*")


def mention_candidates(lines: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """Every alias or identifier span of each line, before overlaps are resolved.

    Case does not matter for aliases.  Either kind matches only where it is bounded by non-alphanumerics
    or line ends.
    """
    lines = lines.select(*LINE_KEY, "line")
    by_alias = find_terms(lines, "line", _alias_lexicon(entity_aliases), ALNUM).withColumn(
        "surface", F.substring("line", F.col("start") + 1, F.char_length("term")))
    ident_class = F.create_map(*[x for p, c in IDENTIFIER_CLASSES for x in (F.lit(p), F.lit(c))])
    first = "".join(p[0] for p, _ in IDENTIFIER_CLASSES)
    # The reach ends after the first digit of the longest name, and other digits go on from there.
    reach = max(len(p) for p, _ in IDENTIFIER_CLASSES) + 2
    surface = F.regexp_extract("ahead", f"^{IDENTIFIER}", 0)
    # Every such name has an underscore, which is far cheaper to look for than the pattern.
    by_name = find_places(lines.filter(F.contains("line", F.lit("_"))), "line", first, f"{IDENTIFIER}(?!{ALNUM})", reach, ALNUM)
    by_name = by_name.withColumn("surface", surface).withColumns({
        "entity_id": F.col("surface"), "entity_class": F.element_at(ident_class, F.regexp_extract("surface", "^([^_]+)_", 1))})
    columns = (*LINE_KEY, "line", "start", (F.col("start") + F.char_length("surface")).alias("end"), "surface", "entity_id", "entity_class")
    return by_alias.select(*columns).unionByName(by_name.select(*columns))


def _apart(spans: str) -> Column:
    """Of an array of spans, those that overlap none before them that is kept."""
    def pick(acc: Column, c: Column) -> Column:
        clash = F.exists(acc, lambda a: (a["start"] < c["end"]) & (c["start"] < a["end"]))
        return F.when(clash, acc).otherwise(F.concat(acc, F.array(c)))

    # The empty slice of the list is an empty array of the same element type.
    return F.when(F.size(spans) < 2, F.col(spans)).otherwise(F.aggregate(spans, F.slice(spans, 1, 0), pick))


def resolve_overlaps(candidates: DataFrame) -> DataFrame:
    """Keep non-overlapping spans per line: longest first, then leftmost.

    Each comes with the ``next`` one of its line, and the first with all of them ``in_line``, so that later steps need
    not bring a line's mentions together again.
    """
    item = F.struct((F.col("start") - F.col("end")).alias("_neg_len"), "start", "end", "surface", "entity_id",
                    "entity_class")
    g = candidates.groupBy(*LINE_KEY).agg(F.first("line").alias("line"),
                                          F.array_sort(F.collect_list(item)).alias("_c"))
    kept = F.transform(_apart("_c"), lambda m: F.struct(
        m["start"].cast("int").alias("start"), m["end"].cast("int").alias("end"), *(m[c].alias(c) for c in ("surface", "entity_id", "entity_class"))))
    e = g.select(*LINE_KEY, "line", F.array_sort(kept).alias("_m")).select("*", F.posexplode("_m").alias("_i", "m"))
    return e.select(*LINE_KEY, "line", "m.*", F.get("_m", F.col("_i") + 1).alias("next"), F.when(F.col("_i") == 0, F.col("_m")).alias("in_line"))


def mentions_with_lines(lines: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """Kept mentions, each carrying its line text for the extraction steps."""
    return resolve_overlaps(mention_candidates(lines, entity_aliases))


def link_entities(lines: DataFrame, entity_aliases: DataFrame) -> DataFrame:
    """Entity mentions per line: ``report_id, chunk_pos, line_pos, start, end, surface, entity_id, entity_class``."""
    return mentions_with_lines(lines, entity_aliases).select(*MENTION_COLS)


# --- triples -------------------------------------------------------------

def _cues(predicate_cues: DataFrame, kind: str) -> DataFrame:
    return predicate_cues.filter(F.col("kind") == kind).select(
        F.lower("cue").alias("cue_key"), "predicate", "target_class", "weight")


def extract_relations(mentions: DataFrame, predicate_cues: DataFrame) -> DataFrame:
    """Entity-to-entity triples where a relation cue is exactly the text between adjacent mentions."""
    m = mentions.filter("next is not null")
    between = F.substring("line", F.col("end") + 1, F.col("next.start") - F.col("end"))
    key = F.regexp_replace(F.lower(_trim(between)), r"(?U)\s+", " ")
    j = m.withColumn("cue_key", key).join(bounded_broadcast(_cues(predicate_cues, "relation")), "cue_key")
    return j.select(*LINE_KEY, F.col("entity_id").alias("subject"), F.col("entity_class").alias("subject_class"),
                    "predicate", F.col("next.entity_id").alias("object"), F.col("next.entity_class").alias("object_class"),
                    F.col("weight").alias("confidence"), F.lit(None).cast("string").alias("unit"),
                    F.lit(None).cast("double").alias("value"))


def _subjects_by_line(mentions: DataFrame) -> DataFrame:
    """Every line with mentions, and these in order.  Lines of reports without an id cannot be told apart and are left out."""
    return mentions.filter("in_line is not null and report_id is not null").select(*LINE_KEY, "line", F.col("in_line").alias("_subjects"))


def cue_occurrences(mentions: DataFrame, predicate_cues: DataFrame, kind: str) -> DataFrame:
    """Every occurrence of the cues of one kind in each line with mentions: ``cue_start, cue_end``, the cue's rule columns and its subject.

    Matching is case-insensitive and bounded by non-letters.  Occurrences may contain or overlap each other.
    The subject is the mention that ends last at or before the cue's start, or null.
    """
    cues = _cues(predicate_cues, kind).withColumnRenamed("cue_key", "term").distinct()
    o = find_terms(_subjects_by_line(mentions), "line", cues)
    before = F.filter("_subjects", lambda m: m["end"] <= F.col("start"))
    return o.withColumn("_s", F.get(before, F.size(before) - 1)).select(
        *LINE_KEY, "line", F.col("start").alias("cue_start"), (F.col("start") + F.char_length("term")).alias("cue_end"),
        "predicate", "target_class", "weight", F.col("_s.entity_id").alias("subject"), F.col("_s.entity_class").alias("subject_class"))


def longest_cues(occurrences: DataFrame) -> DataFrame:
    """Of overlapping occurrences, the longest; of equally long ones, the leftmost."""
    columns = ("cue_start", "cue_end", "predicate", "target_class", "weight", "subject", "subject_class")
    span = F.struct((F.col("cue_start") - F.col("cue_end")).alias("_neg_len"), F.col("cue_start").alias("start"),
                    F.col("cue_end").alias("end"), *columns)
    g = occurrences.groupBy(*LINE_KEY).agg(F.first("line").alias("line"), F.array_sort(F.collect_list(span)).alias("_c"))
    return g.select(*LINE_KEY, "line", F.explode(_apart("_c")).alias("_o")).select(*LINE_KEY, "line", *(f"_o.{c}" for c in columns))


def extract_literals(lines: DataFrame, mentions: DataFrame, predicate_cues: DataFrame) -> DataFrame:
    """Attribute triples: the token after a literal cue becomes a typed string object.

    Cues inside or across other cues each give their own triple.  A triple needs a subject in its line, so
    only the lines that ``mentions`` carry are searched.
    """
    occ = cue_occurrences(mentions, predicate_cues, "literal").filter("subject is not null")
    rest = F.substring("line", F.col("cue_end") + 1, 1 << 30)
    token = F.regexp_replace(F.regexp_extract(rest, r"(?U)^\s*(\S+)", 1), r"\.$", "")
    occ = occ.withColumn("object", token).filter(F.col("object") != "")
    return occ.select(*LINE_KEY, "subject", "subject_class", "predicate", "object",
                    F.col("target_class").alias("object_class"), F.col("weight").alias("confidence"),
                    F.lit(None).cast("string").alias("unit"), F.lit(None).cast("double").alias("value"))


# A number keeps all its digits: none is given back to read as a unit.
NUMBER = r"-?[0-9]++(?:[.,][0-9]++)?+"


def extract_measurements(lines: DataFrame, mentions: DataFrame, predicate_cues: DataFrame,
                         unit_aliases: DataFrame) -> DataFrame:
    """Quantity triples: the number after a measurement cue, with its unit as written.

    The unit is the longest known unit spelling (case-sensitive) that follows
    the number and is itself followed by white space, '.' or the line end;
    otherwise the next non-blank run without one trailing '.'.  As with literals, only the lines that ``mentions``
    carry are searched.
    """
    occ = longest_cues(cue_occurrences(mentions, predicate_cues, "measurement")).filter("subject is not null")
    rest = F.substring("line", F.col("cue_end") + 1, 1 << 30)
    num_re = r"(?U)^\s*(" + NUMBER + ")"
    occ = occ.withColumn("_rest", rest).withColumn("object", F.regexp_extract("_rest", num_re, 1))
    occ = occ.filter(F.col("object") != "")
    units = sorted({r["alias"] for r in unit_aliases.select("alias").collect()}, key=lambda s: (-len(s), s))
    known = F.lit("")
    if units:
        alt = "|".join(py_regex_quote(u) for u in units)
        known = F.regexp_extract("_rest", r"(?U)^\s*" + NUMBER + r"\s*(" + alt + r")(?=\s|\.|$)", 1)
    loose = F.regexp_replace(F.regexp_extract("_rest", r"(?U)^\s*" + NUMBER + r"\s*(\S+)", 1), r"\.$", "")
    unit = F.when(known != "", known).when(loose != "", loose)
    occ = occ.withColumn("unit", unit).withColumn(
        "value", F.replace(F.col("object"), F.lit(","), F.lit(".")).try_cast("double"))
    return occ.select(*LINE_KEY, "subject", "subject_class", "predicate", "object",
                    F.col("target_class").alias("object_class"), F.col("weight").alias("confidence"),
                    "unit", "value")


def normalize_units(measurements: DataFrame, unit_aliases: DataFrame) -> DataFrame:
    """Map unit spellings to one code, and values to the base unit, for known spellings.

    Unknown spellings are kept with ``unit_known`` false; a missing unit
    leaves ``unit_known`` null.
    """
    u = unit_aliases.select(F.col("alias").alias("_alias"), F.col("unit").alias("_unit"), "base_unit", "factor",
                            "offset")
    j = measurements.join(bounded_broadcast(u), measurements["unit"] == u["_alias"], "left")
    known = F.col("_alias").isNotNull()
    return j.select(
        *[c for c in RULE_COLS if c not in ("unit", "value")],
        F.when(known, F.col("_unit")).otherwise(F.col("unit")).alias("unit"), "value",
        F.when(F.col("unit").isNotNull(), known).alias("unit_known"),
        F.when(known, F.col("value") * F.col("factor") + F.col("offset")).alias("base_value"),
        F.when(known, F.col("base_unit")).alias("base_unit"),
    ).select(*RULE_COLS, "unit_known", "base_value", "base_unit")


def score_confidence(rows: DataFrame) -> DataFrame:
    """Add ``score = 1 - prod(1 - w)`` per fact, ``w`` the fact's best confidence in each chunk.

    A fact is ``(report_id, subject, predicate, object)``; every input row is
    kept and rows of one fact share one score.
    """
    fact = Window.partitionBy("report_id", "subject", "predicate", "object")
    # The best row of each chunk counts.  Windows read the rows once, where a join with the scores would compute them twice.
    best = F.row_number().over(Window.partitionBy("report_id", "subject", "predicate", "object", "chunk_pos").orderBy(F.col("confidence").desc())) == 1
    rest = F.product(F.when(F.col("_best"), F.lit(1.0) - F.col("confidence"))).over(fact)
    return rows.withColumn("_best", best).select(*rows.columns, (F.lit(1.0) - rest).alias("score"))
