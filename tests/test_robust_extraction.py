"""Extraction on awkward inputs: every report counts, long payloads, edges of lines, interrupted merges."""

import base64
import json
import time

import pytest

from tripleloom import jobs
from tripleloom.operators import rules as R
from tripleloom.operators.sections import segment_sections

LINES = "report_id long, chunk_pos int, line_pos int, line string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_report_has_a_result(spark, request, folder):
    base = request.getfixturevalue(folder)
    results = jobs.batch_extract_native(spark, base).collect()
    routed = {r.report_id: r for r in jobs.route_documents(spark, base).collect()}
    assert sorted(r.report_id for r in results) == sorted(routed)
    for r in results:
        unread = routed[r.report_id].text is None
        assert unread == any(e.startswith("Document could not be read") for e in r.errors)


def test_units_at_line_ends_and_aliases_with_brackets(spark):
    lines = spark.createDataFrame([
        (1, 0, 0, "Test_1 reached strength 45"), (1, 0, 1, "Test_1 reached strength 12.5"), (1, 0, 2, "Test_1 reached strength 7 MPa."),
        (2, 0, 0, "We used PMMA (cast), not PMMA (cast)2 or xPMMA (cast)."), (2, 0, 1, "PMMA (cast)")], LINES)
    aliases = spark.createDataFrame([(" PMMA (cast) ", "pmma-cast", "Polymer"), ("cast", "cast", "Process")],
                                    "alias string, entity_id string, entity_class string")
    cues = spark.createDataFrame([("reached strength", "hasStrength", "measurement", "QuantitativeValue", 0.9)],
                                 "cue string, predicate string, kind string, target_class string, weight double")
    units = spark.createDataFrame([("MPa", "MPa", "Pa", 1e6, 0.0)], "alias string, unit string, base_unit string, factor double, offset double")
    mentions = R.mentions_with_lines(lines, aliases)
    found = R.extract_measurements(lines, mentions, cues, units).orderBy("line_pos").collect()
    assert [(r.object, r.unit) for r in found] == [("45", None), ("12.5", None), ("7", "MPa")]
    spans = mentions.filter("report_id = 2").orderBy("line_pos", "start").collect()
    assert [(r.line_pos, r.start, r.surface) for r in spans if r.entity_id == "pmma-cast"] == [(0, 8, "PMMA (cast)"), (1, 0, "PMMA (cast)")]


def test_segmentation_time_follows_the_text(spark):
    def seconds(headings: int) -> float:
        text = "".join(f"# Part {i}\nline\n\f" for i in range(headings))
        start = time.time()
        rows = segment_sections(spark.createDataFrame([(1, text)], "report_id long, text string")).collect()
        assert len(rows) == headings and rows[-1].page_range.startswith(f"{headings}-")
        return time.time() - start

    seconds(10)
    assert seconds(20_000) < 20
