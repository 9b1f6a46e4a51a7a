"""The knowledge graph as RDF: N-Triples lines that any triple store loads.

A fact is stated by one line.  What RDF cannot say within that line (classes, unit, value, confidence,
sources) hangs on a node of the fact's own, which refers to the stated triple by ``rdf:subject``,
``rdf:predicate`` and ``rdf:object``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.operators.graph import FACT

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
NAMESPACE = "urn:tripleloom:"
#: Characters that literals hold in escaped form: quotes, backslashes, and whatever may end a line.
ESCAPED = r'["\\\x00-\x1F\x7F-\x9F\u2028\u2029]'


def _iri(kind: str, *names: Column) -> Column:
    """``<urn:tripleloom:kind:name:...>``; different names always give different IRIs.

    Encoded names hold neither colons nor ``~``, which stands for null.
    """
    encoded = (part for name in names for part in (F.lit(":"), F.coalesce(F.url_encode(name), F.lit("~"))))
    return F.concat(F.lit(f"<{NAMESPACE}{kind}"), *encoded, F.lit(">"))


def _literal(text: Column, datatype: str = "") -> Column:
    """A quoted literal; null stays null."""
    escaped = F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), lambda c: F.when(
        c.rlike(ESCAPED), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c)), "")
    return F.concat(F.lit('"'), F.when(text.rlike(ESCAPED), escaped).otherwise(text),
                    F.lit(f'"^^<{XSD}{datatype}>' if datatype else '"'))


def _number(value: Column) -> Column:
    return _literal(F.replace(value.cast("string"), F.lit("Infinity"), F.lit("INF")), "double")


def fact_statements(facts: DataFrame) -> DataFrame:
    """Every fact of the knowledge graph with ``statements``, its N-Triples lines without line ends.

    The first line states the fact.  Entities are told apart by name and class, whether they are subject or
    object.  Objects of an ``xsd:`` class and quantities are literals with the object's text.  The other
    lines describe the fact's node, whose IRI is a digest of the fact; null columns give no line.
    """
    is_literal = F.coalesce(F.col("object_class").startswith("xsd:") | (F.col("object_class") == "QuantitativeValue"), F.lit(False))
    terms = facts.select(
        *FACT, "confidence", "sources", _iri("entity", F.col("subject_class"), F.col("subject")).alias("_s"),
        _iri("predicate", F.col("predicate")).alias("_p"),
        F.when(is_literal, _literal(F.coalesce("object", F.lit("")))).otherwise(
            _iri("entity", F.col("object_class"), F.col("object"))).alias("_o"),
        _iri("fact", F.sha2(F.to_json(F.struct(*FACT), {"ignoreNullFields": "false"}), 256)).alias("_fact"))

    def about(name: str, value: Column) -> Column:
        return F.concat(F.col("_fact"), F.lit(f" <{name}> "), value, F.lit(" ."))

    own = {"subjectClass": _literal(F.col("subject_class")), "objectClass": _literal(F.col("object_class")),
           "unit": _literal(F.col("unit")), "value": _number(F.col("value")), "confidence": _number(F.col("confidence"))}
    lines = F.array(
        F.concat_ws(" ", "_s", "_p", "_o", F.lit(".")), about(f"{RDF}type", F.lit(f"<{RDF}Statement>")),
        about(f"{RDF}subject", F.col("_s")), about(f"{RDF}predicate", F.col("_p")), about(f"{RDF}object", F.col("_o")),
        *(about(f"{NAMESPACE}{name}", value) for name, value in own.items()))
    sources = F.transform("sources", lambda s: about(f"{NAMESPACE}source", _literal(s)))
    return terms.select(*FACT, F.array_compact(F.concat(lines, F.coalesce(sources, F.array().cast("array<string>")))).alias("statements"))


def write_ntriples(statements: DataFrame, path: str) -> None:
    """Write the lines of all facts as text files in N-Triples format to ``path``, which must not exist."""
    statements.select(F.explode("statements").alias("value")).write.mode("errorifexists").text(path)
