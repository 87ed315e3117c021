"""From raw documents to training sequences, in stages that each write their result.

``run(spark, tables_dir)`` reads the table ``documents`` below ``tables_dir`` and
returns the packed sequences. Every stage gets what the one before kept, and all
but the last return the columns of ``documents``. A stage whose output is written
is never repeated when an executor is lost.

Null and empty texts are dropped by the rules; of repeated rows one is packed; an
empty table gives an empty result; further columns, whatever their names, are
passed on up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.near_duplicates import near_duplicates
from tripwire.llm.packing import pack_documents, word_tokenizer
from tripwire.llm.personal_data import redact_personal_data
from tripwire.llm.quality_model import trained_network, with_quality
from tripwire.llm.quality_rules import without_rejected
from tripwire.llm.storage import saved
from tripwire.session import read_table

#: Documents whose probability of good quality is lower are dropped.
LEAST_QUALITY = 0.3


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short and repetitive documents and those made of lines that their whole source shares."""
    return without_rejected(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a network trained on the table ``labels`` takes for junk."""
    network = trained_network(docs, read_table(spark, tables_dir, "labels"))
    score = "quality"
    while score in map(str.lower, docs.columns):
        score += "_"
    return with_quality(docs, network, score=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that share an id with others, or have none, are told apart by their
    texts; of those with equal ids and texts one stays.
    """
    unclear = saved(docs.groupBy(F.col("doc_id").alias("id")).count().where("id IS NULL OR count > 1").select(
        "id", F.lit(True).alias("unclear")), "corpus-unclear-ids")
    # Keys from texts are larger than any id in use, so that a document with a clear id goes first.
    by_text = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.coalesce("row.text", F.lit(""))), 2) + F.lit(1 << 62)
    rows = docs.select(F.struct("*").alias("row")).join(unclear, F.expr("row.doc_id <=> id"), "left").select(
        "row", "unclear", F.when(F.col("unclear"), by_text).otherwise(F.col("row.doc_id")).alias("key"))
    copies = saved(near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).where("NOT kept").select(
        F.col("doc_id").alias("key")).distinct(), "corpus-copies")
    left = rows.join(copies, "key", "left_anti")
    return left.where("unclear IS NULL").unionByName(left.where("unclear").dropDuplicates(["key"])).select("row.*")


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    return redact_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
