"""File readers, schema answers, page selection and triple checks against plain Python."""

import json
import re
import unicodedata
from collections import defaultdict

from tripleloom import jobs
from tripleloom.operators.quality import check_conformance, verify_grounding
from tripleloom.sources.documents import read_pdf_files, read_text_files
from tripleloom.sources.ontology import import_schema_answers
from tripleloom.sources.tables import Tables


def test_files_are_read_whole(spark, tmp_path):
    # Made up, with invalid bytes, a byte order mark and mixed line ends.
    files = {"a.txt": b"one\r\ntwo\rthree\xff\n", "b.txt": b"", "c.txt": "﻿é".encode(), "d.PDF": b"%PDF-1.7 x", "e.pdf": b"junk\xfe"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    texts = {r.path.rpartition("/")[2]: (r.text, r.n_chars) for r in read_text_files(spark, f"file:{tmp_path}", "*.txt").collect()}
    assert texts == {"a.txt": ("one\ntwo\nthree\n", 14), "b.txt": ("", 0), "c.txt": ("﻿é", 2)}
    pdfs = {r.path.rpartition("/")[2]: (bytes(r.content), r.mime_type, r.n_bytes, r.starts_pdf) for r in read_pdf_files(spark, f"file:{tmp_path}").collect()}
    assert pdfs == {"d.PDF": (files["d.PDF"], "application/pdf", 10, True), "e.pdf": (files["e.pdf"], "application/pdf", 5, False)}


def test_schema_answers_become_rows(spark):
    answer = {"B": {"class_name": "B", "allowed_predicates": ["p", "q", "p"], "property_types": {"p": "xsd:string"}, "description": "d"},
              "A": {"class_name": "A", "allowed_predicates": [], "property_types": {}}}
    rows = spark.createDataFrame([(1, json.dumps(answer)), (2, None), (3, "{}"), (4, "<html>"), (5, "[1]")], "answer_id long, answer string")
    assert sorted(map(tuple, import_schema_answers(rows).collect()), key=lambda r: r[:2] + (r[4] or 0,)) == [
        (1, 0, "B", "d", 0, "p", "xsd:string"), (1, 0, "B", "d", 1, "q", None), (1, 0, "B", "d", 2, "p", "xsd:string"), (1, 1, "A", None, None, None, None)]


def test_conformance_verdicts(spark):
    slices = spark.createDataFrame([(1, "A", "p", "B"), (1, "A", "any", "owl:Thing"), (1, "A", "size", "QuantitativeValue"), (1, "E", None, None)],
                                   "report_id long, class_name string, property_name string, target_type string")
    cases = [("A", "p", "B", None, "ok"), ("A", "p", "C", None, "range_mismatch"), ("A", "any", "C", None, "ok"), ("A", "r", "B", None, "predicate_not_allowed"),
             ("a", "p", "B", None, "unknown_class"), ("E", "p", "B", None, "predicate_not_allowed"), ("A", "size", "xsd:float", 1.0, "ok"),
             ("A", "size", "xsd:float", None, "range_mismatch")]
    triples = spark.createDataFrame([(1, 0, i, *c[:4]) for i, c in enumerate(cases)],
                                    "report_id long, chunk_pos int, triple_pos int, subject_class string, predicate string, object_class string, value double")
    assert {r.triple_pos: r.verdict for r in check_conformance(triples, slices).collect()} == {i: c[4] for i, c in enumerate(cases)}


def test_names_are_grounded_by_their_aliases(spark):
    aliases = spark.createDataFrame([("Methyl Benzene", "toluene")], "alias string, entity_id string")
    texts = spark.createDataFrame([(1, 0, "TEST_1 used methyl benzene."), (1, 1, None)], "report_id long, chunk_pos int, text string")
    cases = [(0, "Test_1", "toluene"), (0, "Test_1", "acetone"), (0, "Test_2", "toluene"), (1, "Test_1", "toluene")]
    triples = spark.createDataFrame([(1, c, i, s, o) for i, (c, s, o) in enumerate(cases)], "report_id long, chunk_pos int, triple_pos int, subject string, object string")
    assert {r.triple_pos: r.grounded for r in verify_grounding(triples, texts, aliases).collect()} == {0: True, 1: False, 2: False, 3: False}


def test_pages_and_grounding(spark, odd):
    texts = {r.report_id: r.text for r in jobs.route_documents(spark, odd).collect()}
    chunks = {(r.report_id, r.chunk_pos): r for r in jobs.select_chunk_pages(spark, odd).collect()}
    assert len(chunks) > 100
    for (report, _), r in chunks.items():
        text, span = texts.get(report), re.fullmatch(r"\s*([0-9]+)\s*(?:-\s*([0-9]+)\s*)?", r.page_range or "")
        pages = [] if text is None else text.split("\f")
        if span:
            pages = pages[max(int(span[1]) - 1, 0):int(span[2] or span[1])]
        assert r.n_pages == len(pages) and r.text == (None if text is None else "\n".join(pages))

    def folded(name):
        return unicodedata.normalize("NFKC", name).lower()

    names = defaultdict(set)
    for r in Tables(spark, odd).entity_aliases.collect():
        names[r.entity_id].add(folded(r.alias))
    said = {(r.report_id, r.chunk_pos, r.triple_pos): r for r in jobs.stamp_provenance(spark, odd).collect()}
    found = jobs.verify_grounding(spark, odd).collect()
    assert len(found) == len(said) > 100
    for r in found:
        text, triple = folded(chunks[r.report_id, r.chunk_pos].text or ""), said[r.report_id, r.chunk_pos, r.triple_pos]
        subject, object_ = (any(n and n in text for n in {folded(x)} | names[x]) for x in (triple.subject, triple.object))
        assert (r.subject_found, r.object_found, r.grounded) == (subject, object_, subject and object_)
