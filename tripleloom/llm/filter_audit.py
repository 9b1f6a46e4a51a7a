"""How filters interact: what each of them removes, in every order of applying them.

A document's failure mask tells which filters it fails.  Masks are counted per part of the corpus, so
whatever the number of documents, a part comes down to at most 2 to the number of filters counts.  They form
a decision diagram: a node asks one filter and leads on for the documents that fail it and for those
that pass.  The path on which every filter is passed holds what is left after each step, and the
branches off it what the step removes.  Another order is reached by swaps of adjacent levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.tables import stored

#: Counts that a diagram holds for each mask.
COUNTS = ("documents", "good", "toxic")
STEP_COLUMNS = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
TEXT_FILTERS = "ABCD"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def failed_text_filters(text: str) -> int:
    """Bits of the failed ones among: A, under 200 words; B, under half the words distinct; C, over 3% of the
    characters capital letters; D, any of the symbols ``#$%&*|``."""
    written = text.encode()
    words = written.split()  # at ASCII white space
    capitals = len(written) - len(written.translate(None, _CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
              len(written) > len(written.translate(None, _SYMBOLS)))
    return sum(f << i for i, f in enumerate(failed))


class Diagram:
    """A decision diagram over failure masks whose leaves are tuples of counts.

    A node is ``(if failed, if passed)``; its depth tells which filter it asks.  Sums and swaps are worked
    out once for equal nodes.
    """

    def __init__(self, filters: str, masks: dict[int, tuple[int, ...]]):
        self.order = filters
        self.sums = cache(self._sum)
        self.swapped = cache(self._swapped)
        none = (0,) * len(COUNTS)
        level = [masks.get(m, none) for m in range(1 << len(filters))]
        while len(level) > 1:  # the last filter has the mask's highest bit
            passed, failed = level[:len(level) // 2], level[len(level) // 2:]
            level = list(zip(failed, passed))
        self.root = level[0]

    def _sum(self, node: tuple, depth: int) -> tuple[int, ...]:
        if depth == len(self.order):
            return node
        return tuple(map(sum, zip(*(self.sums(child, depth + 1) for child in node))))

    def _swapped(self, node: tuple, above: int) -> tuple:
        if above:
            return tuple(self.swapped(child, above - 1) for child in node)
        (both, first), (second, neither) = node
        return (both, second), (first, neither)

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and below it."""
        self.root = self.swapped(self.root, level)
        self.order = self.order[:level] + self.order[level + 1] + self.order[level] + self.order[level + 2:]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts that it removes and those that it keeps."""
        node = self.root
        for depth, name in enumerate(self.order, 1):
            failed, node = node
            yield name, self.sums(failed, depth), self.sums(node, depth)


def swaps_through_orders(n: int) -> Iterator[int]:
    """Levels whose successive swaps lead through all orders of ``n`` filters, each met once."""
    if n < 2:
        return
    down = True
    for below in [*swaps_through_orders(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if below is not None:
            yield below + down
        down = not down


def audit_steps(filters: str, masks: dict[int, tuple[int, ...]]) -> list[tuple]:
    """``STEP_COLUMNS`` for all orders of ``filters``, from the counts of each failure mask (bit i: filter i fails)."""
    diagram, orders = Diagram(filters, masks), {}
    for level in [None, *swaps_through_orders(len(filters))]:
        if level is not None:
            diagram.swap(level)
        orders[diagram.order] = list(diagram.steps())
    fails = {f: sum(c[0] for m, c in masks.items() if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: masks.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    shares = dict.fromkeys(filters, 0)
    for steps in orders.values():
        for name, gone, _ in steps:
            shares[name] += gone[0]
    return [(order, step, left[0], gone[0], fails[name] - gone[0], alone[name], gone[1], gone[2], shares[name])
            for order in map("".join, permutations(filters))
            for step, (name, gone, left) in enumerate(orders[order], 1)]


def failure_masks(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """``(part, mask, documents, good, toxic)``: documents per part and failure mask, labelled ones among them.

    Bits 0 to 3 are those of ``failed_text_filters``, bit 4 is set if a document of a smaller id has the same
    text.  Null texts and parts count as empty, a null id as larger than all others.  A document counts
    as good or toxic if any of its rows in ``labels`` says so.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.as_py() or "" for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [b["id"], b["part"], pa.array(map(failed_text_filters, texts), pa.int32()),
                 pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary())],
                ["id", "part", "mask", "digest"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), "text")
    rows = stored(rows.mapInArrow(judge, "id long, part string, mask int, digest binary"), "masks")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ("part", "mask", "good", "toxic")
    rows = rows.join(marks, "id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})

    # The first documents of each text are counted and taken from the counts of all, so no document meets
    # its copies in a join.
    rows = rows.groupBy("digest", F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), *kind).agg(F.count("*").alias("n"))
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).join(rows, ["digest", "id"])
    both = rows.groupBy(*kind).agg(F.sum("n").alias("n")).join(first.groupBy(*kind).agg(F.sum("n").alias("first")), list(kind), "left")
    both = both.withColumn("first", F.coalesce("first", F.lit(0)))
    split = F.explode(F.array(F.struct(F.col("mask"), F.col("first").alias("n")),
                              F.struct((F.col("mask") + (1 << len(TEXT_FILTERS))).alias("mask"), (F.col("n") - F.col("first")).alias("n"))))
    return both.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.mask").agg(
        F.sum("s.n").alias("documents"), F.sum(F.col("s.n") * F.col("good")).alias("good"), F.sum(F.col("s.n") * F.col("toxic")).alias("toxic"))


def audit_filters(masks: DataFrame, filters: str) -> DataFrame:
    """``part`` and ``STEP_COLUMNS``: for every part, order and step, what the step's filter does.

    ``masks`` is what ``failure_masks`` gives, at most one row per part and mask.  ``kept`` is what is
    left after the step and ``removed`` what goes there; ``redundant`` documents fail the filter but went
    earlier; ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost`` are the labelled ones
    among the removed.  ``shapley`` sums what the filter removes over all orders.  No documents give no rows.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, counts in zip(b["part"].to_pylist(), b["counts"].to_pylist()):
                steps = list(zip(*audit_steps(filters, {c["mask"]: tuple(c[n] for n in COUNTS) for c in counts})))
                names = [c.split()[0] for c in STEP_COLUMNS.split(", ")]
                kinds = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]] for c in STEP_COLUMNS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps[0])), *map(pa.array, steps, kinds)], ["part", *names])

    grouped = masks.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("counts"))
    return grouped.mapInArrow(audit, f"part string, {STEP_COLUMNS}")
