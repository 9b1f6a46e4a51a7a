"""Token counts through a cache keyed by content.

Counting needs an encoding, the dearest step of a text pipeline, yet corpora repeat texts within a
crawl and from one crawl to the next.  Counts are therefore kept in a table keyed by the SHA-256 of
the text, one folder per tokenizer version; only distinct texts that the table lacks are encoded, and
their counts are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripleloom.llm.tokens import tokenizer_on_workers
from tripleloom.session import path_exists


def tokenizer_version(path: str) -> str:
    """Digest of a vocabulary file: counts of one version never serve another."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:32]


def _encode(texts: DataFrame, path: str) -> DataFrame:
    """``(digest, text)`` to ``(digest, n_tokens)``."""
    tokenizer = tokenizer_on_workers(texts.sparkSession, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer().encode
        for b in batches:
            n = [len(encode(t.as_py())) // 4 for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["digest"], pa.array(n, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``(id_col, n_bytes, n_tokens)``, one row per row of ``docs``.

    The normalised content that is looked up is the text itself, a null one as the empty text, since
    any other change could change the count.  Null or repeated ids and repeated rows each keep their
    row; further columns of ``docs`` are ignored.  The counts of new texts are appended below
    ``cache_path``; a text that two runs append at once is read as one, and a run that stopped while it
    appended can be repeated.
    """
    spark = docs.sparkSession
    store = f"{cache_path.rstrip('/')}/tokenizer={tokenizer_version(tokenizer_path)}"
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    missing = texts.groupBy("digest").agg(F.first("text").alias("text"))
    counted = spark.read.schema("digest binary, n_tokens long")
    if path_exists(spark, store):
        missing = missing.join(counted.parquet(store).select("digest"), "digest", "left_anti")
    _encode(missing, tokenizer_path).write.mode("append").parquet(store)
    counts = counted.parquet(store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = texts.select(id_col, F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sizes.join(counts, "digest").select(id_col, "n_bytes", "n_tokens")
