"""Corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.llm.lines import clean_lines
from slotscope.llm.main_text import main_text
from slotscope.llm.mixing import MAX_PATTERNS, capped_targets, mix_sources
from slotscope.llm.near_duplicates import near_duplicates
from slotscope.llm.nearest import nearest
from slotscope.llm.pieces import encode
from slotscope.llm.ranked_search import ranked_search
from slotscope.llm.repeated_spans import remove_repeats
from slotscope.llm.shards import assign_shards
from slotscope.llm.warc import read_archives, write_archives
from slotscope.session import saved

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE, MIX_REPEATS = 1.5, 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and figures of the line rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document; the smallest id of each is kept."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns source_size, target and copies.

    Needs doc_id, source and size. Sources in order of their names, null last,
    weigh 5, 2 and 1 in turn and share 1.5 times all words, each at most twice
    its own. The sizes of the sources, at most MAX_PATTERNS, are gathered on the driver.
    """
    words = docs.groupBy("source").agg(F.sum("size").alias("words"))
    sizes = {r["source"]: r["words"] for r in words.limit(MAX_PATTERNS + 1).collect()}
    if len(sizes) > MAX_PATTERNS:
        raise ValueError(f"documents have over {MAX_PATTERNS} sources")
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}
    targets = capped_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_REPEATS)
    known = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in names], "_source string, source_size long, target double")
    mixed = mix_sources(docs.withColumn("_sources", F.array("source")), "doc_id", "size", "_sources",
                        targets, MIX_REPEATS).drop("_sources")
    return mixed.drop("source_size", "target").join(
        F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    docs = saved(table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document already has."""
    return remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", shards)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's digest."""
    files = write_archives(table(spark, tables_dir, "pages"))
    return read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode(table(spark, tables_dir, "documents").select("doc_id", "text"), model, restored="restored")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents"))
