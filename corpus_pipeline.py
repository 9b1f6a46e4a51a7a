"""From raw documents to packed training sequences.

``STAGES`` run in order; each works on all documents that the one before kept.  A stage takes the session,
the documents and the folder of the tables, and returns documents with the same columns, the last one the
pieces of the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripleloom.llm.jobs import SEQUENCE_END_ID, SEQUENCE_TOKENS, SHINGLE_WORDS
from tripleloom.llm.packing import pack_documents
from tripleloom.llm.personal import mask_personal_data
from tripleloom.llm.quality import keep_clean
from tripleloom.llm.simhash import keep_one_of_each
from tripleloom.llm.tables import intermediate
from tripleloom.llm.tokens import vocabulary
from tripleloom.session import fresh_path, remove_path
from tripleloom.sources.tables import read_table

#: Documents without a word go.  Of the labelled documents under 50 words, most are good.
MIN_WORDS = 1


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, short ones included."""
    return keep_clean(docs, min_words=MIN_WORDS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates."""
    return keep_one_of_each(docs, SHINGLE_WORDS)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences, with its ids (unsigned 32-bit, little-endian)."""
    return pack_documents(docs, vocabulary(None, "word_bpe_49k.json"), SEQUENCE_TOKENS, SEQUENCE_END_ID, with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each stage's result is stored before the next one reads it, and deleted when that is done, as is whatever
    a stage stores on its way.  Only the last result stays.  Null texts count as empty.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        with intermediate(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if last:
            remove_path(spark, last)
        docs, last = spark.read.schema(result.schema).parquet(path), path
    return docs
