"""Near-duplicate embeddings: every pair with a cosine of at least a threshold.

Vectors are compared in tiles, each the product of two blocks.  A tile first multiplies the vectors
rounded to 8 bits.  How far each unit vector moves by rounding is known, which bounds how far a cosine
can be off; only pairs that may reach the threshold are computed again, in double precision.  So no pair
is lost and none below the threshold stays.

Equal vectors count as one until the end.  A tile returns no pairs: per vector it returns how many
others it is linked with, and one member of the group that the tile's links put it in.  The number of
tiles grows with the square of the number of distinct vectors; tiles are independent tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.components import connected_components
from tripleloom.llm.tables import stored

THRESHOLD = 0.9
#: Components of the vectors of one block: 8192 vectors of 64, 512 of 1024.
BLOCK_VALUES = 1 << 19
#: Rows of a tile that are multiplied at once, and pairs that are verified at once.
STRIP = 512
VERIFIED = 1 << 16
LEVELS = 127


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a[i]`` and ``b[i]``; a set is known by its smallest member."""
    while ((x := parent[a]) != (y := parent[b])).any():
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def linked_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield arrays ``(i, j)`` of rows of ``vectors``, ``i`` in ``left``, ``j`` in ``right``, with cosines from ``threshold``."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors / norms[:, None]
    step = np.abs(units).max() / LEVELS
    levels = np.rint(units / step)
    # The length of what rounding took away, itself rounded up.
    moved = np.linalg.norm(units - levels * step, axis=1) * (1 + 1e-9) + 1e-12
    # Products of 8-bit levels are whole numbers, which this type adds up without error.
    levels = levels.astype(np.float32 if LEVELS ** 2 * vectors.shape[1] < 1 << 24 else np.float64)
    most, others = moved[right].max(), levels[right].T
    for s in range(0, len(left), STRIP):
        i = left[s:s + STRIP]
        # <u, v> differs from the rounded product by at most m(u) + m(v) + 3 m(u) m(v).
        least = (threshold - moved[i] - most - 3 * moved[i] * most) / step ** 2
        rows, columns = np.nonzero(levels[i] @ others >= np.floor(least)[:, None])
        a, b = i[rows], right[columns]
        a, b = a[a != b], b[a != b]
        for k in range(0, len(a), VERIFIED):
            x, y = a[k:k + VERIFIED], b[k:k + VERIFIED]
            cosine = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (norms[x] * norms[y])
            yield x[cosine >= threshold], y[cosine >= threshold]


def _tile(table: pa.Table, threshold: float) -> pa.Table:
    size = table["size"][0].as_py()
    own, node, copies = (table[c].to_numpy() for c in ("own", "node", "copies"))
    vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
    left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
    links, parent = np.zeros(len(own), np.int64), np.arange(len(own))
    for a, b in linked_pairs(vectors, left, right, threshold):
        links += np.bincount(a, copies[b], len(own)).astype(np.int64)
        if own.min() != own.max():
            links += np.bincount(b, copies[a], len(own)).astype(np.int64)
        _join(parent, a, b)
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "root": node[parent[found]]})


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(id_col, n_links, component_id)`` for every row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, copies included;
    ``component_id`` is the smallest id reachable through links, itself included.  Vectors that are null
    or zero, or hold null or non-finite components, link with nothing, nor do vectors of different
    lengths.  Further columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.withColumn("vector", F.when(finite & F.exists("vector", lambda x: x != 0), F.col("vector")))
    distinct = rows.filter("vector is not null").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.size("vector")).alias("size"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    sizes = stored(distinct.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / BLOCK_VALUES).alias("blocks")), "sizes")
    placed = distinct.join(sizes, "size").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    paired = placed.select("size", "own", "node", "copies", "vector",
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = paired.groupBy("size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = stored(tiles.applyInArrow(lambda t: _tile(t, threshold), "node long, links long, root long"), "vector-links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        groups, "node", "left").select("node", "vector", "id", F.coalesce("root", "node").alias("root"),
                                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(least, "root").select("vector", "n_links", "component_id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
