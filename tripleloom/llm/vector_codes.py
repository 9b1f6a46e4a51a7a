"""Compression of vectors to one byte per part, by codebooks fitted in whole numbers.

Vectors are cut into equal parts; a part is coded by the nearest entry of the codebook of its position.
Components are scaled and rounded down, and codebooks are averaged in whole numbers, so the result does
not depend on how the rows are split among tasks.

The table is laid out once for all rounds: each part's values are sorted along a Hilbert curve and cut
into flat blocks, which store the box around their values and the values' sum.  In a round, the distances
of the entries to a box tell which of them can be nearest to anything inside.  A block left with one
entry adds its sum without a look at its values; the others compare their values with that shortlist.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tripleloom.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Values in a block, and vectors that are laid out together.
BLOCK = 64
CHUNK = 8192
#: Steps per dimension of the curve's grid: 2 to this power.
GRID_BITS = 6
LAYOUT = ("places", "values", "low", "high", "sums")


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points``, one a row, along a Hilbert curve through the cube around them."""
    x = points - points.min(axis=0)
    x >>= max(0, int(x.max()).bit_length() - GRID_BITS)
    dimensions, steps = range(x.shape[1]), [1 << b for b in range(GRID_BITS - 1, 0, -1)]
    # Turn and mirror each cube so that its part of the curve starts and ends where its neighbours' do.
    for step in steps:
        for i in dimensions:
            swapped = np.where(x[:, i] & step, 0, (x[:, 0] ^ x[:, i]) & (step - 1))
            x[:, 0] ^= np.where(x[:, i] & step, step - 1, swapped)
            x[:, i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=1)
    turned = np.zeros(len(x), x.dtype)
    for step in steps:
        turned ^= np.where(x[:, -1] & step, step - 1, 0)
    x ^= turned[:, None]
    planes = [x >> b & 1 for b in range(GRID_BITS - 1, -1, -1)]
    return np.lexsort(np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1).T[::-1])


def laid_out(parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``LAYOUT`` of the values ``(part, vector, component)``: places in curve order, values, boxes and sums of blocks."""
    places = np.stack([hilbert_order(p) for p in parts])
    values = np.take_along_axis(parts, places[:, :, None], axis=1)
    starts = np.arange(0, values.shape[1], BLOCK)
    low, high, sums = (f.reduceat(values, starts, axis=1) for f in (np.minimum, np.maximum, np.add))
    return places, values, low, high, sums


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the nearest, or tie for it, of some value inside."""
    low, high = low[:, None], high[:, None]
    least = np.maximum(np.maximum(low - entries, entries - high), 0)
    most = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return (least ** 2).sum(axis=2) <= (most ** 2).sum(axis=2).min(axis=1)[:, None]


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value, the index of the nearest entry, the first of equals, and the squared distance."""
    distance = ((values[:, None] - entries) ** 2).sum(axis=2)
    found = distance.argmin(axis=1)
    return found, distance[np.arange(len(values)), found]


def _summed(values: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per entry, the sum of one part's values nearest to it, and behind that their number."""
    total = np.zeros((len(entries), values.shape[1] + 1), np.int64)
    listed = shortlists(low, high, entries)
    sole, first = listed.sum(axis=1) == 1, listed.argmax(axis=1)
    sizes = np.minimum(len(values) - BLOCK * np.arange(len(low)), BLOCK)
    np.add.at(total, first[sole], np.column_stack([sums, sizes])[sole])
    for b in np.flatnonzero(~sole).tolist():
        block, short = values[b * BLOCK:(b + 1) * BLOCK], np.flatnonzero(listed[b])
        found = short[nearest(block, entries[short])[0]]
        np.add.at(total, found, np.column_stack([block, np.ones(len(block), np.int64)]))
    return total


def _coded(values: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of one part's values."""
    listed = shortlists(low, high, entries)
    codes, errors = np.empty(len(values), np.uint8), np.empty(len(values), np.int64)
    for b in range(len(low)):
        at, short = slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(listed[b])
        found, errors[at] = nearest(values[at], entries[short])
        codes[at] = short[found]
    return codes, errors


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``(part, vector, component)`` of an Arrow list column; missing components at the end are 0."""
    sizes = np.asarray(vectors.value_lengths())
    found = np.zeros((len(sizes), PARTS * width))
    found[np.arange(found.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten(), np.float64)
    most = (1 << 28) // isqrt(width)  # squared distances then fit in 64 bits
    whole = np.floor(np.clip(found * SCALE, -most, most)).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(sizes), PARTS, width).swapaxes(0, 1))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``CHUNK`` rows, the last one shorter."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, CHUNK - rows))
            batch, rows = batch.slice(held[-1].num_rows), rows + held[-1].num_rows
            if rows == CHUNK:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _restored(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The carried rows and the layout of each stored chunk."""
    for i in range(batch.num_rows):
        layout = [np.frombuffer(batch[c][i].as_buffer(), np.int32 if c in ("places", "values") else np.int64) for c in LAYOUT]
        yield batch["rows"][i].values, [layout[0].reshape(PARTS, -1), *(a.reshape(PARTS, -1, width).astype(np.int64) for a in layout[1:])]


def compress_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks ``(part, entry, component)`` they refer to.

    The codes are ``(id_col, *keep, codes, error)``: one byte per part, and the squared distance of the
    scaled vector to its entries.  Vectors that are null or hold null or non-finite components have no
    row; repeated rows each keep theirs.  A vector shorter than the longest, or whose length is no multiple
    of the number of parts, counts as filled up with zeros; components beyond about 30,000 count as that.
    The codebooks start with the vectors of the smallest ids, null ids last; fewer vectors than entries
    give shorter codebooks.  An empty table gives no rows and codebooks without entries.
    """
    carried = (id_col, *keep)
    rows = embeddings.select(F.col(vector_col).alias("vector"), F.struct(*carried).alias("row"))
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    width = max(1, -(-(rows.agg(F.max(F.size("vector"))).head()[0] or 0) // PARTS))
    first = rows.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").select("vector").limit(ENTRIES)
    first = [r.vector for r in first.collect()]
    books = _whole_numbers(pa.array(first, pa.list_(pa.float64())), width)

    schema = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType)), *(StructField(c, BinaryType()) for c in LAYOUT)])
    arrow = to_arrow_schema(schema)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _chunks(batches):
            layout = laid_out(_whole_numbers(t["vector"].combine_chunks(), width))
            stored_as = [a.astype(np.int32 if c in ("places", "values") else np.int64).tobytes() for c, a in zip(LAYOUT, layout)]
            own = pa.ListArray.from_arrays([0, t.num_rows], t["row"].combine_chunks())
            yield pa.RecordBatch.from_arrays([own.cast(arrow.field("rows").type), *(pa.array([b], pa.binary()) for b in stored_as)], schema=arrow)

    blocks = stored(rows.mapInArrow(lay_out, schema), "vector-blocks")

    for _ in range(ROUNDS if first else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                for _, (_, *layout) in _restored(batch, width):
                    total += np.stack([_summed(*part, entries) for *part, entries in zip(*layout, books)])
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

        # One number for each component of the codebooks, however many rows there are.
        sums = blocks.drop("rows").withColumn("rows", F.array()).select(*blocks.columns).mapInArrow(add_up, "place long, total long")
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for r in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
            total.flat[r.place] = r.total
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)

    coded = StructType([*rows.schema["row"].dataType.fields, StructField("codes", BinaryType()), StructField("error", LongType())])
    coded_arrow = to_arrow_schema(coded)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, (places, values, low, high, _) in _restored(batch, width):
                codes, errors = np.empty((len(own), PARTS), np.uint8), np.zeros(len(own), np.int64)
                for p, place in enumerate(places):
                    codes[place, p], error = _coded(values[p], low[p], high[p], books[p])
                    errors[place] += error
                found = pa.array(codes.view(f"V{PARTS}").ravel().tolist(), pa.binary())
                yield pa.RecordBatch.from_arrays([*own.flatten(), found, pa.array(errors)], schema=coded_arrow)

    return stored(blocks.mapInArrow(code, coded), "vector-codes"), books
