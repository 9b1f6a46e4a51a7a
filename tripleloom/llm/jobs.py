"""The operators of this subpackage, applied to whole tables of a data folder.

Every function takes ``(spark, sf_dir)``, reads ``<sf_dir>/<table>.parquet`` and returns one row per
document, page, vector or piece, with digests in place of bulky results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripleloom.llm.counts import count_tokens
from tripleloom.llm.filter_audit import audit_filters, failure_masks
from tripleloom.llm.licenses import scan_licenses
from tripleloom.llm.packing import pack_documents
from tripleloom.llm.page_text import extract_main_text
from tripleloom.llm.personal import KINDS, find_personal_data
from tripleloom.llm.pieces import encode_pieces
from tripleloom.llm.quality import base_failed, is_clean, judge_quality
from tripleloom.llm.simhash import near_duplicates
from tripleloom.llm.token_files import read_token_files, write_token_files
from tripleloom.llm.tokens import vocabulary
from tripleloom.llm.vector_codes import compress_vectors
from tripleloom.llm.vectors import near_vectors
from tripleloom.operators.joins import bounded_broadcast
from tripleloom.session import fresh_path
from tripleloom.sources.tables import read_table

CONTEXT_TOKENS = 1024
#: Tokens of a packed training sequence, and the id that ends each document in it.
SEQUENCE_TOKENS, SEQUENCE_END_ID = 4096, 1
#: Words in a shingle of a document's fingerprint.
SHINGLE_WORDS = 3


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of 1024 tokens."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), vocabulary(None, "byte_bpe_50k.json"),
                          fresh_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents as compressed token files, and read each document's place back."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), vocabulary(None, "byte_bpe_50k.json"), path, end_id=2)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether the quality rules keep it."""
    q = F.col("quality")
    return judge_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *(q[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(q).alias("base_failed"), is_clean(q).alias("kept"), q["n_passage_words"].alias("n_passage_words"),
        q["longest_repeat"].alias("longest_repeat"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), SHINGLE_WORDS)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again; digests of ids and text."""
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), vocabulary(None, "piece_bpe_32k.model"), end_id=2,
                            with_decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more; one vector of each group is kept."""
    groups = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every stored web page, without markup and whatever surrounds it."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary(None, "word_bpe_49k.json"),
                          SEQUENCE_TOKENS, SEQUENCE_END_ID)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, sf_dir, "documents")).withColumn(
        "strict", F.filter("spans", lambda s: s["base"]))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("strict")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as eight hexadecimal codes, its error and that of all with the same label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, sf_dir, "embeddings"), keep=("label",))
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of applying them."""
    masks = failure_masks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return audit_filters(masks, "ABCDE")
