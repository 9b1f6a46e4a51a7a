"""Packing of documents into token sequences of fixed size, by a grouping genetic algorithm.

Documents are tokenised and cut only where they are longer than a sequence.  The pieces are then dealt
into lots of bounded size, which are packed independently.  Each lot evolves on several islands: tasks
with packings of their own.  A child takes whole well-filled sequences from one parent, drops the other
parent's sequences that hold any of their pieces, and best-fits the pieces this displaces.  In every other
generation a packing's emptiest sequences and a few more are taken apart and packed anew instead.  A child
replaces the worst packing if it is better and new.  After each epoch every island's best packing migrates to the lot's other islands.  A lot is done when it needs no
more sequences than its tokens fill.

The emptiest sequence of every lot is then taken apart and packed again with those of the other lots.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.tables import stored
from tripleloom.llm.tokens import tokenizer_on_workers

LOT = 20_000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 60
POPULATION = 4


def best_fit(lengths: np.ndarray, order: np.ndarray, size: int, bins: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Put the pieces in ``order`` each where it leaves least room, opening new sequences as needed.

    ``bins`` gives every piece's sequence so far, ``room`` what each sequence has left; a new ``bins`` is
    returned.
    """
    bins, n = bins.copy(), len(room)
    holders: list[list[int]] = [[] for _ in range(size + 1)]
    for b, r in enumerate(room.tolist()):
        holders[r].append(b)
    rooms = sum(1 << r for r, held in enumerate(holders) if held)  # bit r: some sequence has room for r tokens
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            r = length + (fitting & -fitting).bit_length() - 1
            b = holders[r].pop()
            if not holders[r]:
                rooms ^= 1 << r
        else:
            r, b, n = size, n, n + 1
        bins[piece] = b
        holders[r - length].append(b)
        rooms |= 1 << r - length
    return bins


def _renumbered(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]


def _refitted(lengths: np.ndarray, size: int, bins: np.ndarray, displaced: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``bins`` with the ``displaced`` pieces fitted in anew, those of a small ``order`` first."""
    child = bins.copy()
    child[displaced] = -1
    placed = child >= 0
    child[placed] = _renumbered(child[placed])
    room = size - np.bincount(child[placed], lengths[placed]).astype(np.int64)
    return best_fit(lengths, displaced[np.argsort(order, kind="stable")], size, child, room)


def _cross(lengths: np.ndarray, size: int, a: np.ndarray, b: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A child of ``a`` that takes over well-filled sequences of ``b``."""
    fill = np.bincount(b, lengths)
    good = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    taken = good[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[taken]] = True
    displaced = np.flatnonzero(broken[a] & ~taken)
    return _refitted(lengths, size, np.where(taken, a.max() + 1 + b, a), displaced, -lengths[displaced])


def _mutated(lengths: np.ndarray, size: int, bins: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``bins`` with its emptiest twentieth of sequences and as many others packed anew, in a shuffled order."""
    fill = np.bincount(bins, lengths)
    broken = (rng.random(len(fill)) < 0.05) | (fill <= np.partition(fill, len(fill) // 20)[len(fill) // 20])
    displaced = np.flatnonzero(broken[bins])
    return _refitted(lengths, size, bins, displaced, -lengths[displaced] * (1 + 0.3 * rng.random(len(displaced))))


def _fitness(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; of equals, the packing whose free room lies in fewer sequences."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float(fill @ fill)


def evolve(lengths: np.ndarray, size: int, packings: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing an island finds from the ``packings`` that came to it."""
    rng, least = np.random.default_rng(seed), -(-int(lengths.sum()) // size)
    packings = list(packings)
    while len(packings) < POPULATION:
        # The first fits the longest pieces first; the others shuffle pieces of similar length.
        noise = rng.random(len(lengths)) * 0.2 * len(packings)
        order = np.argsort(-lengths * (1 + noise), kind="stable")
        packings.append(best_fit(lengths, order, size, np.full(len(lengths), -1), np.empty(0, np.int64)))
        if packings[-1].max() < least:
            return packings[-1]
    scores = [_fitness(lengths, bins) for bins in packings]
    for generation in range(GENERATIONS):
        if min(scores)[0] <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        child = _cross(lengths, size, packings[a], packings[b], rng) if generation % 2 else _mutated(lengths, size, packings[a], rng)
        score, worst = _fitness(lengths, child), scores.index(max(scores))
        if score < scores[worst] and score not in scores:
            packings[worst], scores[worst] = child, score
    return packings[scores.index(min(scores))]


def _pack_lots(pieces: DataFrame, size: int, level: int) -> DataFrame:
    """``(row, length, lot, bin, fill, offset)`` of pieces ``(row, length)``, each lot packed on its own."""
    spark = pieces.sparkSession
    lots = max(1, -(-pieces.count() // LOT))
    dealt = pieces.groupBy(F.pmod(F.xxhash64("row", F.lit(level)), F.lit(lots)).alias("lot")).agg(
        F.array_sort(F.collect_list(F.struct("row", "length"))).alias("pieces"))
    dealt = stored(dealt.select("lot", "pieces.row", "pieces.length", F.array().cast("array<array<int>>").alias("best")), "lots")

    def island(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [evolve(np.array(r["length"]), size, [np.array(p) for p in r["best"]], r["seed"]) for r in b.to_pylist()]
            yield pa.RecordBatch.from_arrays([b["lot"], pa.array([f.tolist() for f in found], pa.list_(pa.int32()))], ["lot", "bins"])

    used = F.aggregate("length", F.lit(0).cast("long"), lambda s, x: s + x)
    for epoch in range(EPOCHS):
        open_lots = dealt.filter((F.size("best") == 0) | (F.array_max(F.col("best")[0]) + 1 > F.ceil(used / size)))
        if epoch and open_lots.isEmpty():
            break
        # A lot's islands are rows of their own, so they run as separate tasks.
        islands = open_lots.select("*", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
        islands = islands.withColumn("seed", F.pmod(F.xxhash64("lot", "island", F.lit(epoch)), F.lit(1 << 31)))
        elites = islands.repartition(min(lots * ISLANDS, 100_000), "lot", "island").mapInArrow(island, "lot long, bins array<int>")
        moved = elites.groupBy("lot").agg(F.array_sort(F.collect_list("bins"), lambda a, b: F.when(
            F.array_max(a) < F.array_max(b), -1).when(F.array_max(a) > F.array_max(b), 1).otherwise(0)).alias("moved"))
        dealt = stored(dealt.join(moved, "lot", "left").select(
            "lot", "row", "length", F.coalesce("moved", "best").alias("best")), "lots")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                row, length, bins = (np.array(r[c], np.int64) for c in ("row", "length", "bins"))
                order = np.argsort(bins, kind="stable")
                row, length, bins = row[order], length[order], bins[order]
                fill = np.bincount(bins, length).astype(np.int64)
                offset = np.cumsum(length) - length - (np.cumsum(fill) - fill)[bins]
                yield pa.RecordBatch.from_pydict({"row": row, "length": length, "lot": np.full(len(row), r["lot"]),
                                                  "bin": bins, "fill": fill[bins], "offset": offset})

    best = dealt.select("lot", "row", "length", F.col("best")[0].alias("bins"))
    return stored(best.mapInArrow(place, "row long, length long, lot long, bin long, fill long, offset long"), "packed")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``(row, sequence_id, offset)`` of pieces ``(row, length)`` with lengths from 1 to ``size``."""
    # Full pieces have the negative ids, packed sequences one of their level, lot and number in the lot.
    done = pieces.filter(F.col("length") == size).select(
        "row", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, level = pieces.filter(F.col("length") < size), 0
    while True:
        packed = _pack_lots(left, size, level)
        at = (F.lit(level << 56) + F.shiftleft("lot", 20) + F.col("bin")).alias("sequence_id")
        emptiest = packed.groupBy("lot").agg(F.min(F.struct("fill", "bin")).alias("open")).select("lot", "open.bin")
        if emptiest.limit(2).count() < 2:
            break
        done = done.union(packed.join(emptiest, ["lot", "bin"], "left_anti").select("row", at, "offset"))
        left, level = packed.join(emptiest, ["lot", "bin"], "left_semi").select("row", "length"), level + 1
    return done.union(packed.select("row", at, "offset"))


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, ids)``: every text's ids with ``end_id``, cut every ``size`` ids.

    A null text counts as empty.  Selecting without ``ids`` is cheap: they are 4-byte integers in one binary.
    """
    tokenizer = tokenizer_on_workers(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer()
        for b in batches:
            rows, ids = [], []
            for k, text in enumerate(b["text"]):
                whole = own.encode(text.as_py()) + end
                for i in range(0, len(whole), 4 * size):
                    ids.append(whole[i:i + 4 * size])
                    rows.append((k, i // (4 * size), i // 4, len(ids[-1]) // 4, zlib.crc32(ids[-1])))
            k, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({"id": b["id"].take(pa.array(k)), "piece": piece.astype(np.int32), "start": start,
                                              "length": length, "ids_crc32": crc, "ids": pa.array(ids, pa.binary())})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """All documents packed into sequences of at most ``size`` tokens.

    One row per piece: ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``, and ``ids`` on
    request.  ``start`` counts the document's ids before the piece, ``offset`` the sequence's.  Repeated rows
    are packed as documents of their own; further columns are ignored.  No documents give no rows.
    """
    pieces = token_pieces(docs, tokenizer_path, size, end_id, id_col, text_col)
    pieces = stored((pieces if with_ids else pieces.drop("ids")).withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("row", "length"), size), "row").drop("row")
