"""Heading segmentation against a line-by-line plain-Python segmenter."""

import re

from tripleloom.operators.sections import segment_sections, select_chunk_pages
from tripleloom.plans.native import partitioned_texts
from tripleloom.sources.tables import read_table


def brute_sections(text):
    """(heading, page_first, page_last, text) per section, reading lines in order."""
    parts = re.split(r"([\n\f])", text)
    lines, page = [], 1
    for i in range(0, len(parts), 2):
        lines.append((parts[i], page))
        if i + 1 < len(parts) and parts[i + 1] == "\f":
            page += 1
    sections, cur = [], None
    for line, pg in lines:
        if line.startswith("#"):
            cur = {"head": line, "lines": [], "first": pg, "last": pg}
            sections.append(cur)
        else:
            if cur is None:
                cur = {"head": None, "lines": [], "first": pg, "last": pg}
                sections.append(cur)
            cur["lines"].append(line)
            cur["last"] = pg
    out = []
    for s in sections:
        body = "\n".join(s["lines"])
        if s["head"] is None:
            if body.strip():
                out.append(("", s["first"], s["last"], body))
        else:
            out.append((s["head"].lstrip("#").strip(), s["first"], s["last"], body))
    return out


def test_sections_match_line_reader(spark, sf001):
    texts = partitioned_texts(read_table(spark, sf001, "reports"))
    got = {}
    for r in segment_sections(texts).collect():
        got.setdefault(r.report_id, []).append((r.chunk_pos, r.chunk_id, r.heading, r.page_range, r.text))
    n = 0
    for r in texts.collect():
        want = [(i, f"chunk-{i + 1:03d}", h, f"{a}-{b}", t) for i, (h, a, b, t) in enumerate(brute_sections(r.text))]
        assert sorted(got.get(r.report_id, [])) == want, r.report_id
        n += len(want)
    assert n > 0


def test_made_up_layout(spark):
    # A made-up report: preamble, a heading without '#', a page break inside a section.
    text = "Preamble line\n# Methods \nmixed\fstill methods\n#Results\nstrong\n"
    df = spark.createDataFrame([(1, text)], "report_id bigint, text string")
    rows = [(r.heading, r.page_range, r.text) for r in segment_sections(df).orderBy("chunk_pos").collect()]
    assert rows == [("", "1-1", "Preamble line"), ("Methods", "1-2", "mixed\nstill methods"),
                    ("Results", "2-2", "strong\n")]


def test_page_ranges(spark):
    texts = spark.createDataFrame([(1, "a\fb\f\fd"), (2, None), (3, "")], "report_id long, text string")
    wanted = {"1-2": "a\nb", " 2 ": "b", "0-1": "a", "3-9": "\nd", "5": "", "3-2": "", "0": "", "all": "a\nb\n\nd", None: "a\nb\n\nd",
              "2-" + "9" * 60: "b\n\nd", "9" * 60: ""}
    chunks = [(1, i, span) for i, span in enumerate(wanted)] + [(2, 0, "1"), (3, 0, "1"), (4, 0, "all")]
    got = select_chunk_pages(spark.createDataFrame(chunks, "report_id long, chunk_pos int, page_range string"), texts).collect()
    assert {r.page_range: r.text for r in got if r.report_id == 1} == wanted
    assert sorted((r.report_id, r.n_pages, r.text) for r in got if r.report_id > 1 and r.text is not None) == [(3, 1, "")]
    assert {(r.report_id, r.n_pages) for r in got if r.text is None} == {(2, 0), (4, 0)}
