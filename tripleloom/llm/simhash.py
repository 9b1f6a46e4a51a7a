"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles.  Documents whose fingerprints differ in few bits are near duplicates.

Fingerprints within three bits of each other agree in at least five of their eight bytes.  So three of
the four bytes of one half agree, and a pair meets under at least one of eight keys: a half of the
fingerprint without one of its bytes.  Under each key the bytes that a pair shares are tallied; pairs
with fewer than the guaranteed five go, and the rest are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tripleloom.llm.components import connected_components
from tripleloom.llm.tables import stored

MAX_BITS = 3
SEED = 42
#: Fingerprints compared in one group; larger groups are cut into pairs of blocks.
BLOCK = 4096


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The SimHash of a word sequence, as a signed 64-bit integer; without words 0."""
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprints of texts: words between ASCII white space, with A to Z in lower case; null as empty."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode().lower().split(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(of, "long")(text)


def _keys(mark: Column) -> Column:
    """Each half of the fingerprint without one of its bytes, with the number of that byte as ``kind``."""
    def kept(byte: int) -> int:
        own = range(byte // 4 * 4, byte // 4 * 4 + 4)
        return int.from_bytes(bytes(255 if i in own and i != byte else 0 for i in range(8)), "little", signed=True)

    return F.array(*(F.struct(F.lit(i).alias("kind"), mark.bitwiseAND(F.lit(kept(i))).alias("rest")) for i in range(8)))


def _joined(marks: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all marks which near pairs connect: one fewer than each component has marks."""
    left = np.sort(marks)
    while len(left) > 1:
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            differ = left ^ reached.pop()
            same_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (same_bytes >= 8 - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
            for mark in left[near]:
                yield int(root), int(mark)
            reached.extend(left[near])
            left = left[~near]


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints ``mark`` wherever a chain of near pairs does."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index guarantees pairs of up to {MAX_BITS} differing bits")
    posted = marks.select("mark", F.explode(_keys(F.col("mark"))).alias("key")).select("mark", "key.*")
    sizes = posted.groupBy("kind", "rest").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    # Every pair of blocks is one group, so that any two fingerprints of a large key meet in one.
    groups = posted.join(sizes.withColumn("blocks", blocks), ["kind", "rest"]).withColumn("own", own).select(
        "kind", "rest", "mark", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own")
    groups = groups.groupBy("kind", "rest", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = [p for marks in b["marks"] for p in _joined(marks.values.to_numpy(), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.agg(F.collect_list("mark").alias("marks")).filter(F.size("marks") > 1).select("marks").mapInArrow(
        link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable through links, itself included;
    null only where none of them has an id.  Texts without words share the fingerprint 0 and are linked
    like any others.  Repeated rows stay, further columns are ignored.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("mark")), "fingerprints")
    marks = marked.groupBy("mark").agg(F.min("id").alias("id"))
    roots = connected_components(fingerprint_links(marks, max_bits)).withColumnRenamed("node", "mark")
    found = stored(marks.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark")), "roots")
    least = found.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = found.select("mark", "root").join(least, "root").select("mark", "component_id")
    return marked.join(groups, "mark").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id; rows without an id come last.

    Rows are told apart by a key of their own, so different texts that share an id all stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    doc = F.col("doc")
    key = F.struct(doc[id_col].isNull().alias("last"), doc[id_col].alias("id"), "row")
    groups = near_duplicates(rows.select(key.alias("key"), doc[text_col].alias("text")), shingle, max_bits, "key", "text")
    gone = groups.filter(F.col("key.row") != F.col("component_id.row")).select("key.row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
