"""The knowledge graph as N-Triples, read back by a small parser written after the format's grammar."""

import re
from collections import defaultdict

from tripleloom import jobs
from tripleloom.operators.graph import FACT
from tripleloom.operators.rdf import NAMESPACE, RDF, fact_statements, write_ntriples
from tripleloom.session import fresh_path

IRI = r'<([^\x00-\x20<>"{}|^`\\]*)>'
LINE = re.compile(rf'{IRI} {IRI} (?:{IRI}|"((?:[^"\\\n\r]|\\[tbnrf"\'\\]|\\u[0-9A-F]{{4}})*)"(?:\^\^{IRI})?) \.')
SCHEMA = ("subject string, subject_class string, predicate string, object string, object_class string, unit string, "
          "value double, confidence double, sources array<string>")
#: Made-up names that are easily confused, or hard to write.
NAMES = ["", " ", "a", "A", "a ", "a b", "a+b", "a%20b", "a:b", "~", "*", "..", "\xe9", "e\u0301", 'say "hi"', "back\\slash", "two\nlines",
         "\r\t\x00\x0b\x85\u2028 ", "<tag>", "\U0001f600", "\\u0041"]


def parsed(line):
    found = LINE.fullmatch(line)
    assert found and line.splitlines() == [line], line
    s, p, iri, text, _ = found.groups()
    return s, p, ("iri", iri) if text is None else ("text", re.sub(r"\\u(....)", lambda m: chr(int(m[1], 16)), text))


def check(facts, exported):
    """Compare the facts with what their lines say; an IRI stands for one entity, and an entity has one IRI."""
    entity, predicate, nodes = {}, {}, set()
    expected = {tuple(f[c] for c in FACT): f for f in facts}
    assert len(exported) == len(expected) == len(facts)
    for row in exported:
        f = expected[tuple(row[c] for c in FACT)]
        first, *rest = map(parsed, row.statements)
        assert entity.setdefault((f.subject, f.subject_class), first[0]) == first[0]
        assert predicate.setdefault(f.predicate, first[1]) == first[1]
        if f.object_class is not None and (f.object_class.startswith("xsd:") or f.object_class == "QuantitativeValue"):
            assert first[2] == ("text", f.object)
        else:
            assert first[2][0] == "iri" and entity.setdefault((f.object, f.object_class), first[2][1]) == first[2][1]
        about = defaultdict(list)
        for node, name, value in rest:
            about[name].append(value)
        assert len({node for node, _, _ in rest}) == 1 and rest[0][0] not in nodes
        nodes.add(rest[0][0])
        assert [about[f"{RDF}{part}"] for part in ("subject", "predicate", "object")] == [[("iri", first[0])], [("iri", first[1])], [first[2]]]
        for name, value in (("subjectClass", f.subject_class), ("objectClass", f.object_class), ("unit", f.unit)):
            assert about[NAMESPACE + name] == ([] if value is None else [("text", value)])
        for name, value in (("value", f.value), ("confidence", f.confidence)):
            assert [float(v) for _, v in about[NAMESPACE + name]] == ([] if value is None else [value])
        assert [v for _, v in about[f"{NAMESPACE}source"]] == list(f.sources or [])
    assert len(set(entity.values())) == len(entity) and len(set(predicate.values())) == len(predicate)


def test_hard_names_survive(spark):
    rows = [(n, c, n, o, oc, n, v, 0.5, [n, "x"]) for i, n in enumerate(NAMES) for c, o, oc, v in (
        ("C", n, "xsd:string", float("inf")), ("", n, "C", None), ("c", NAMES[i - 1], "QuantitativeValue", -1e-300))]
    rows += [("a", None, "a", "b", None, None, None, None, None), ("a", "~", "a", "b", "~", "", None, None, [])]
    facts = spark.createDataFrame(rows, SCHEMA)
    check(facts.collect(), fact_statements(facts).collect())
    path = fresh_path(spark, "test-rdf")
    write_ntriples(fact_statements(facts), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(lines) == sorted(line for r in fact_statements(facts).collect() for line in r.statements)
    assert fact_statements(facts.limit(0)).count() == 0


def test_whole_graph(spark, odd):
    check(jobs.build_knowledge_graph(spark, odd).collect(), jobs.export_rdf_graph(spark, odd).collect())
