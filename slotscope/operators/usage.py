"""Table and column usage derived from unified QUERY jobs.

A job uses each distinct table in its ``referenced_tables``. Aggregates are
first reduced per (pattern, table) where the measure allows it, so the
joins with the catalog grow with distinct patterns and tables rather than
with job rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import norm_user, sum0, table_fqn
from slotscope.functions.sqltext import filter_identifiers, identifier_tokens, selects_all_columns
from slotscope.operators.unify import TABLE_KEY


def job_tables(jobs: DataFrame, *extra: str) -> DataFrame:
    """One row per (job, distinct referenced table), with the three name parts
    as project_id, dataset_id, table_name; null or empty lists give nothing."""
    refs = jobs.select("job_id", *extra, F.explode(F.array_distinct("referenced_tables")).alias("t"))
    return refs.where(F.col("t").isNotNull()).select(
        "job_id", *[c for c in extra if c not in TABLE_KEY],
        F.col("t.project_id").alias("project_id"), F.col("t.dataset_id").alias("dataset_id"),
        F.col("t.table_id").alias("table_name"))


def table_usage(query_jobs: DataFrame, current_tables: DataFrame) -> DataFrame:
    """Queries, users, bytes and last use per table read by QUERY jobs."""
    used = job_tables(query_jobs, "user_email", "total_bytes_processed", "creation_time")
    usage = used.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct(norm_user()).alias("n_users"),
        sum0("total_bytes_processed").alias("total_bytes"),
        F.max("creation_time").alias("last_used"))
    catalog = current_tables.select(*TABLE_KEY, F.lit(True).alias("in_catalog"))
    return (usage.join(catalog, TABLE_KEY, "left")
            .select(*TABLE_KEY, "n_queries", "n_users", "total_bytes", "last_used",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def pattern_table_load(patterned: DataFrame) -> DataFrame:
    """Jobs and bytes per (pattern, table), the unit of the column analyses."""
    used = job_tables(patterned, "pattern_id", "total_bytes_processed")
    return used.groupBy("pattern_id", *TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum("total_bytes_processed").alias("bytes"))


def filter_load(patterned: DataFrame) -> DataFrame:
    """Jobs and bytes per table read and pattern, with the identifiers that it filters on.

    Jobs of one pattern that read the same tables are counted first, so the
    identifiers are read from the pattern once and not for every job.
    """
    load = patterned.groupBy("pattern_id", "pattern", "referenced_tables").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.sum("total_bytes_processed").alias("bytes"))
    refs = load.withColumn("idents", filter_identifiers("pattern")).select(
        "pattern_id", "idents", "n_jobs", "bytes", F.explode(F.array_distinct("referenced_tables")).alias("t"))
    return refs.where(F.col("t").isNotNull()).select(
        "pattern_id", "idents", F.col("t.project_id").alias("project_id"), F.col("t.dataset_id").alias("dataset_id"),
        F.col("t.table_id").alias("table_name"), "n_jobs", "bytes")


def filter_column_usage(patterned: DataFrame, current_columns: DataFrame) -> DataFrame:
    """How often each catalog column is filtered on, with the bytes scanned.

    Jobs are first counted per pattern and tables read; only then are the
    filter identifiers exploded and matched with the catalog's columns.
    """
    # A plain explode would add a filter on the identifiers, which Spark moves
    # below the grouping, where it reads them from the pattern of every job.
    load = filter_load(patterned).select("pattern_id", *TABLE_KEY, "n_jobs", "bytes",
                                         F.explode_outer("idents").alias("ident"))
    cols = current_columns.select(*TABLE_KEY, "column_name",
                                  F.lower("column_name").alias("ident"))
    hits = load.join(cols, TABLE_KEY + ["ident"])
    return (hits.groupBy(*TABLE_KEY, "column_name")
            .agg(F.sum("n_jobs").cast("bigint").alias("n_queries"),
                 F.sum("bytes").cast("bigint").alias("total_bytes")))


def table_access_by_user(query_jobs: DataFrame) -> DataFrame:
    used = job_tables(query_jobs, "user_email", "total_bytes_processed", "creation_time")
    return (used.groupBy(norm_user().alias("user"),
                         F.concat_ws(".", *TABLE_KEY).alias("table"))
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 sum0("total_bytes_processed").alias("total_bytes"),
                 F.min("creation_time").alias("first_read"),
                 F.max("creation_time").alias("last_read")))


def job_table_pairs(query_jobs: DataFrame) -> DataFrame:
    """Every unordered pair of distinct tables one job reads, table_a < table_b.

    Pairs are formed inside one job's own reference list, which is short; no
    pairs are formed across jobs.
    """
    names = query_jobs.select(
        "job_id", "user_email", "total_bytes_processed",
        F.array_sort(F.array_distinct(F.filter(F.transform("referenced_tables", table_fqn),
                                               lambda x: x.isNotNull()))).alias("ts"))
    names = names.where(F.size("ts") >= 2)
    a = names.select("*", F.posexplode("ts").alias("ia", "table_a"))
    return (a.select("*", F.posexplode("ts").alias("ib", "table_b"))
            .where(F.col("ia") < F.col("ib"))
            .drop("ts", "ia", "ib"))


def join_pair_usage(query_jobs: DataFrame) -> DataFrame:
    pairs = job_table_pairs(query_jobs)
    return pairs.groupBy("table_a", "table_b").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct(norm_user()).alias("n_users"),
        F.sum("total_bytes_processed").cast("bigint").alias("total_bytes"))


def partition_filter_missing(patterned: DataFrame, current_tables: DataFrame) -> DataFrame:
    """Reads of partitioned tables whose pattern does not filter on the
    partition column."""
    parts = current_tables.where(F.col("partition_column").isNotNull()).select(
        *TABLE_KEY, "partition_column")
    jobs = patterned.select("job_id", "user_email", "total_bytes_processed", "referenced_tables",
                            filter_identifiers("pattern").alias("idents"))
    used = job_tables(jobs, "user_email", "idents", "total_bytes_processed")
    missing = (used.join(parts, TABLE_KEY)
               .where(~F.array_contains("idents", F.lower("partition_column"))))
    return (missing.groupBy(*TABLE_KEY, "partition_column")
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.count_distinct(norm_user()).alias("n_users"),
                 F.sum("total_bytes_processed").cast("bigint").alias("total_bytes")))


def clustering_candidates(filter_usage: DataFrame, current_tables: DataFrame,
                          min_bytes: int = 1073741824, k: int = 4) -> DataFrame:
    """Up to k most-filtered columns of large unclustered base tables."""
    cand = current_tables.where(
        (F.col("table_type") == "BASE TABLE") & (F.col("size_bytes") >= min_bytes)
        & (F.col("clustering_columns").isNull() | (F.size("clustering_columns") == 0))
    ).select(*TABLE_KEY, "size_bytes", "partition_column")
    cols = (filter_usage.join(cand, TABLE_KEY)
            .where(F.col("partition_column").isNull()
                   | (F.col("column_name") != F.col("partition_column"))))
    w = Window.partitionBy(*TABLE_KEY).orderBy(
        F.col("n_queries").desc(), F.col("total_bytes").desc(), F.col("column_name").asc())
    return (cols.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select(*TABLE_KEY, "column_name", "position", "n_queries", "total_bytes",
                    "size_bytes"))


def unused_columns(patterned: DataFrame, current_tables: DataFrame,
                   current_columns: DataFrame) -> DataFrame:
    """Columns of queried current tables that no query naming the table mentions."""
    patterns = patterned.select("pattern_id", "pattern").dropDuplicates(["pattern_id"]).select(
        "pattern_id", identifier_tokens("pattern").alias("tokens"),
        selects_all_columns("pattern").alias("star"))
    load = pattern_table_load(patterned).join(
        current_tables.select(*TABLE_KEY), TABLE_KEY)
    per_table = load.groupBy(*TABLE_KEY).agg(F.sum("n_jobs").cast("bigint").alias("n_table_queries"))
    # Tokens each table's queries mention; a star query marks every column.
    mentions = (load.join(patterns, "pattern_id")
                .select(*TABLE_KEY, "star", F.explode(
                    F.when(F.col("star"), F.array(F.lit("*"))).otherwise(F.col("tokens")))
                    .alias("token"))
                .select(*TABLE_KEY, "token").distinct())
    cols = current_columns.select(*TABLE_KEY, "column_name", "data_type", "ordinal_position",
                                  F.lower("column_name").alias("token"))
    starred = mentions.where(F.col("token") == "*").select(*TABLE_KEY)
    named = cols.join(mentions, TABLE_KEY + ["token"], "left_semi")
    unused = (cols.join(per_table, TABLE_KEY)
              .join(starred, TABLE_KEY, "left_anti")
              .join(named.select(*TABLE_KEY, "column_name"), TABLE_KEY + ["column_name"],
                    "left_anti"))
    return unused.select(*TABLE_KEY, "column_name", "data_type", "ordinal_position",
                         "n_table_queries")


def large_unpartitioned_tables(query_jobs: DataFrame, current_tables: DataFrame,
                               min_bytes: int = 10737418240) -> DataFrame:
    big = current_tables.where(
        (F.col("table_type") == "BASE TABLE") & F.col("partition_column").isNull()
        & (F.col("size_bytes") >= min_bytes)).select(*TABLE_KEY, "size_bytes", "row_count")
    reads = (job_tables(query_jobs, "total_bytes_processed")
             .join(big.select(*TABLE_KEY), TABLE_KEY, "left_semi")
             .groupBy(*TABLE_KEY)
             .agg(F.count(F.lit(1)).alias("n_queries"),
                  F.sum("total_bytes_processed").alias("bytes_read")))
    return (big.join(reads, TABLE_KEY, "left")
            .select(*TABLE_KEY, "size_bytes", "row_count",
                    F.coalesce("n_queries", F.lit(0)).cast("bigint").alias("n_queries"),
                    F.coalesce("bytes_read", F.lit(0)).cast("bigint").alias("bytes_read")))


def stale_tables(unified: DataFrame, current_tables: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Current tables not read within ``days`` before ``as_of`` (a timestamp
    column or value)."""
    if not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    reads = (job_tables(unified.where(F.col("job_type") == "QUERY"), "creation_time")
             .groupBy(*TABLE_KEY).agg(F.max("creation_time").alias("last_read")))
    writes = (unified.where(F.col("destination_table").isNotNull())
              .groupBy(F.col("destination_table.project_id").alias("project_id"),
                       F.col("destination_table.dataset_id").alias("dataset_id"),
                       F.col("destination_table.table_id").alias("table_name"))
              .agg(F.max("creation_time").alias("last_write")))
    cutoff = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    t = (current_tables.select(*TABLE_KEY, "table_type", "size_bytes")
         .join(reads, TABLE_KEY, "left").join(writes, TABLE_KEY, "left"))
    idle_days = F.floor((F.unix_micros(as_of) - F.unix_micros("last_read")) / F.lit(86400e6))
    return (t.where(F.col("last_read").isNull() | (F.col("last_read") < cutoff))
            .select(*TABLE_KEY, "table_type", "size_bytes", "last_read", "last_write",
                    idle_days.cast("bigint").alias("days_idle")))


def table_cost_share(query_jobs: DataFrame) -> DataFrame:
    """Each QUERY job's bytes and slot time split evenly over the distinct
    tables it reads, so that per-table totals add up to the workload total
    (unlike table usage, which credits every table in full)."""
    refs = query_jobs.select(
        "job_id", "total_bytes_processed", "total_slot_ms",
        F.array_distinct(F.filter("referenced_tables", lambda t: t.isNotNull())).alias("ts"))
    refs = refs.where(F.size("ts") > 0)
    per = refs.select("total_bytes_processed", "total_slot_ms", F.size("ts").alias("k"),
                      F.explode("ts").alias("t"))
    return (per.groupBy(F.col("t.project_id").alias("project_id"),
                        F.col("t.dataset_id").alias("dataset_id"),
                        F.col("t.table_id").alias("table_name"))
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.coalesce(F.sum(F.col("total_bytes_processed") / F.col("k")), F.lit(0.0))
                 .alias("bytes_share"),
                 F.coalesce(F.sum(F.col("total_slot_ms") / F.col("k")), F.lit(0.0)).alias("slot_ms_share")))
