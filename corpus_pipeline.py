"""Prepares a corpus for training in stages, each applied to what the one before kept.

``STAGES`` lists (name, function) pairs. A function takes ``(spark, docs, sf_dir)``
and returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.llm.lines import clean_lines
from slotscope.llm.near_duplicates import Similarity, near_duplicates
from slotscope.llm.pieces import encode
from slotscope.llm.queries import WORD, mix_documents
from slotscope.llm.repeated_spans import remove_repeats
from slotscope.session import new_work_dir, saved


def with_text_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text, if the documents have that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much."""
    return with_text_length(clean_lines(docs, report="_quality").where("_quality.kept").drop("_quality"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents count as near duplicates from a similarity of 0.8. Of rows that
    repeat both id and text, one stays.
    """
    copies = near_duplicates(docs, how=Similarity(threshold_percent=80)).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti").dropDuplicates(["doc_id", "text"])


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents without any text left go."""
    cleaned = remove_repeats(docs, count="_removed")
    return with_text_length(cleaned.where("_removed = 0 or trim(text) != ''").drop("_removed"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.struct("doc_id", "source", size.alias("size"))
    copies = mix_documents(saved(docs.select(key.alias("key")).select("key.*"))).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("key"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(copies.distinct(), "key").select("row", F.explode("copies")).select("row.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs.select("doc_id", "source", "text"), model).select(
        "doc_id", "source", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("substring dedup", substring_dedup),
    ("source mixing", source_mixing),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
