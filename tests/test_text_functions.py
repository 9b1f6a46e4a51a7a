"""Normal forms and lossy decoding, which run without Python workers."""

import random
import time
import unicodedata

from pyspark.sql import functions as F

from tripleloom import jobs
from tripleloom.functions.text import nfkc
from tripleloom.sources.documents import read_text_files, readable_texts


def test_normal_forms_equal_the_standard(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé1́ﬁ²Åｶﾞ각İ\U0001d400 \n", k=8)) for _ in range(500)] + ["", "plain", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", nfkc(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows] == [None if t is None else unicodedata.normalize("NFKC", t) for t in texts]


def test_invalid_bytes_are_dropped_and_nothing_else(spark):
    # Bytes made up for the test, some of them deliberately broken.
    parts = [b"a", b"b", b"\x01", "�é日😀".encode(), b"\xff", b"\xc3", b"\xe6\x97", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xef\xbf"]
    rng = random.Random(3)
    contents = [bytearray(b"".join(rng.choices(parts, k=rng.randint(0, 9)))) for _ in range(2000)]
    reports = spark.createDataFrame([(i, "a.txt", None, c) for i, c in enumerate(contents)], "report_id long, document_uri string, text string, content binary")
    found = {r.report_id: r.text for r in readable_texts(reports).collect()}
    assert found == {i: bytes(c).decode("utf-8", errors="ignore") for i, c in enumerate(contents)}


def test_outlines_need_no_python_workers(spark, sf001):
    plan = jobs.outline_documents_native(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_many_files_are_listed_at_once(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"{i}%20+a é.txt").write_bytes(b"" if i % 1000 == 0 else b"x")
    (tmp_path / "0.other").write_bytes(b"")
    start = time.time()
    found = read_text_files(spark, str(tmp_path), "*.txt")
    assert time.time() - start < 5  # one call for each file would take about 10 s
    assert found.count() == 3000
    assert {r.path.rsplit("/", 1)[1] for r in found.filter("text = ''").collect()} == {f"{i}%20+a é.txt" for i in (0, 1000, 2000)}
