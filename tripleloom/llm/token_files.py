"""Token-id files, compressed by replacing repeated id pairs.

Documents are tokenised and written in ascending id order.  A file holds blocks of about two million
ids.  Within a block, frequent pairs of neighbouring symbols are replaced by a new symbol, again and
again; the block stores the replaced pairs (the rules), how many ids each new symbol stands for, and
what is left of the sequence.  Every document ends with a marker that no pair takes in, so a
document's symbols can be found and expanded without decoding those before it.

Files are Parquet tables with one row per block, so any store that Spark reaches will do, and a lost
executor's tasks are simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripleloom.llm.tokens import tokenizer_on_workers

BLOCK_IDS = 2_000_000
#: A pair must occur so often in a block to become a rule.
MIN_PAIRS = 12
HASH_BITS = 18

BLOCK_SCHEMA = ("shard long, block long, n_ids long, marker long, end_id long, width int, rules binary, "
                "expansions binary, symbols binary, doc_ids array<long>, lengths array<long>")


def _frequent_pairs(symbols: np.ndarray, marker: int, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs to replace next, most frequent first, and where they occur: positions and pair numbers."""
    left, right = symbols[:-1], symbols[1:]
    # A rough count by hash leaves few positions whose pairs need exact counts.
    slot = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) >> np.uint32(32 - HASH_BITS)
    often = np.bincount(slot, minlength=1 << HASH_BITS) >= MIN_PAIRS * 2
    at = np.flatnonzero(often[slot] & (left != marker) & (right != marker))
    pairs = left[at].astype(np.uint64) << np.uint64(32) | right[at]
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    n = np.diff(np.append(starts, len(ordered)))
    starts, n = starts[n >= MIN_PAIRS], n[n >= MIN_PAIRS]
    best = ordered[starts[np.argsort(-n, kind="stable")[:room]]]
    if not len(best):
        return best, at[:0], at[:0]
    by_value = np.argsort(best)
    number = by_value[np.searchsorted(best[by_value[:-1]], pairs)]
    found = best[number] == pairs
    return best, at[found], number[found]


def compress_ids(symbols: np.ndarray, marker: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols above ``marker``.

    Returns the rules (pairs of symbols), how many ids each rule's symbol stands for, and the
    remaining sequence, in which no pair is frequent.  New symbols stay within 16 bits where ``marker`` does;
    should they run out, frequent pairs remain.
    """
    symbols = symbols.astype(np.uint32)
    most = (1 << 16 if marker < 1 << 16 else 1 << 32) - marker - 1
    rules, sizes = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    while len(symbols) > 1 and len(rules) < most:
        pairs, at, number = _frequent_pairs(symbols, marker, min(most - len(rules), 4096))
        if not len(pairs):
            break
        # Of occurrences that overlap, every other one is replaced, from the left.
        first = np.concatenate(([True], np.diff(at) != 1))
        run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, number = at[taken], number[taken]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = np.concatenate([np.ones(marker + 1, np.int64), sizes])
        symbols[at] = marker + 1 + len(rules) + number
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        rules, sizes = np.concatenate([rules, new]), np.concatenate([sizes, known[new].sum(axis=1)])
        symbols = symbols[keep]
    return rules, sizes, symbols


def expand_ids(rules: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, marker: int, end_id: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; ``symbols`` may be any slice of a block's sequence."""
    size = np.concatenate([np.ones(marker + 1, np.int64), sizes])
    start = np.concatenate([np.arange(marker + 1), marker + 1 + np.cumsum(sizes) - sizes])
    flat = np.concatenate([np.arange(marker + 1, dtype=np.uint32), np.zeros(int(sizes.sum()), np.uint32)])
    flat[marker] = end_id
    for k, (a, b) in enumerate(rules.tolist(), marker + 1):
        middle = start[k] + size[a]
        flat[start[k]:middle] = flat[start[a]:start[a] + size[a]]
        flat[middle:start[k] + size[k]] = flat[start[b]:start[b] + size[b]]
    n = size[symbols]
    return flat[np.repeat(start[symbols] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


def write_token_files(docs: DataFrame, tokenizer_path: str, out_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenise every text and write its ids, ``end_id`` last, in ascending ``id_col`` order.

    A null text counts as empty.  Null ids come first; repeated ids keep all their rows, in any order
    among themselves.  Further columns are ignored.
    """
    tokenizer = tokenizer_on_workers(docs.sparkSession, tokenizer_path)
    schema = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("n_ids", pa.int64()), ("marker", pa.int64()),
                        ("end_id", pa.int64()), ("width", pa.int32()), ("rules", pa.binary()),
                        ("expansions", pa.binary()), ("symbols", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer()
        marker = max(own.library.get_vocab_size() - 1, end_id) + 1
        end = np.array([marker], "<u4").tobytes()
        shard, block = TaskContext.get().partitionId(), 0
        ids: list = []
        parts: list[bytes] = []
        size = 0

        def done() -> pa.RecordBatch:
            rules, sizes, symbols = compress_ids(np.frombuffer(b"".join(parts), "<u4"), marker)
            width = 2 if marker < 1 << 16 else 4
            lengths = [len(p) // 4 for p in parts]
            row = (shard, block, sum(lengths), marker, end_id, width, rules.astype(f"<u{width}").tobytes(),
                   sizes.astype("<u4").tobytes(), symbols.astype(f"<u{width}").tobytes(), ids, lengths)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for b in batches:
            for doc, text in zip(b["id"], b["text"]):
                ids.append(doc.as_py())
                parts.append(own.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield done()
                    block, ids, parts, size = block + 1, [], [], 0
        if ids:
            yield done()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(n, "id").sortWithinPartitions("id")
    ordered.mapInArrow(write, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(out_path)


def _block_parts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, their expansion lengths and the compressed sequence of a stored block."""
    kind = f"<u{row['width']}"
    return (np.frombuffer(row["rules"], kind).reshape(-1, 2), np.frombuffer(row["expansions"], "<u4").astype(np.int64),
            np.frombuffer(row["symbols"], kind))


def read_documents(spark: SparkSession, path: str, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, ids)`` of the documents whose ids ``wanted`` holds; only their own symbols are expanded.

    Ids that the files lack give no row, nor do null ids; an id written more than once gives all its rows.
    Further columns of ``wanted`` are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                rules, sizes, symbols = _block_parts(r)
                ends = np.flatnonzero(symbols == r["marker"]) + 1
                places = np.sort(r["places"])
                starts = np.concatenate([[0], ends])[places]
                own = np.concatenate([symbols[i:j] for i, j in zip(starts, ends[places])])
                ids = expand_ids(rules, sizes, own, r["marker"], r["end_id"]).astype(np.int64)
                cut = np.split(ids, np.cumsum(np.array(r["lengths"])[places])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["doc_ids"][k] for k in places], pa.int64()), pa.array(cut, pa.list_(pa.int64()))], ["doc_id", "ids"])

    blocks = spark.read.parquet(path)
    places = blocks.select("shard", "block", F.posexplode("doc_ids").alias("place", "id")).join(
        wanted.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi")
    # A block holds a bounded number of ids, so the list of its wanted places is bounded too.
    return blocks.join(places.groupBy("shard", "block").agg(F.collect_list("place").alias("places")), ["shard", "block"]).select(
        "width", "rules", "expansions", "symbols", "marker", "end_id", "lengths", "doc_ids", "places").mapInArrow(
        read, "doc_id long, ids array<long>")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: ``(doc_id, start, n_tokens, ids_crc32)`` and ``ids`` if asked for.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.list_(pa.int64()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                ids = expand_ids(*_block_parts(r), r["marker"], r["end_id"]).astype("<u4")
                ends = np.cumsum(r["lengths"])
                starts = ends - r["lengths"]
                cut = [ids[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
                n = len(cut)
                columns = [[r["shard"]] * n, [r["block"]] * n, r["doc_ids"], starts, r["lengths"],
                           [zlib.crc32(c) for c in cut]] + [cut] * with_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    blocks = spark.read.parquet(path)
    kinds = "shard long, block long, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    docs = blocks.select("width", "rules", "expansions", "symbols", "marker", "end_id", "lengths", "shard", "block",
                         "doc_ids").mapInArrow(read, kinds)
    # One row per file meets in the window without a key; blocks are summed within their file.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("file_start"))
    places = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(
        before.partitionBy("shard").orderBy("block")), F.lit(0)).alias("block_start")).join(files, "shard")
    return docs.join(places, ["shard", "block"]).select(
        "doc_id", (F.col("file_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
        *["ids"] * with_ids)
