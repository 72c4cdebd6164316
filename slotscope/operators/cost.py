"""Cost attribution of unified jobs: per user, project-day, team, reservation,
statement type and error, and hourly slot load.

All are hash aggregations with map-side partial aggregation, so a hot key
(one service account issues a large share of jobs) is pre-reduced in every
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.common import count_where, failed, hours_between, norm_user, sum0, utc_day


def cost_by_user(unified: DataFrame) -> DataFrame:
    return unified.groupBy(norm_user().alias("user")).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        count_where(F.col("job_type") == "QUERY").alias("n_query_jobs"),
        count_where(failed()).alias("n_failed"),
        sum0("total_bytes_billed").alias("bytes_billed"),
        sum0("total_slot_ms").alias("slot_ms"),
        F.count_distinct("project_id").alias("n_projects"))


def cost_by_project_day(unified: DataFrame) -> DataFrame:
    return unified.groupBy("project_id", utc_day("creation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        count_where(failed()).alias("n_failed"),
        sum0("total_bytes_processed").alias("bytes_processed"),
        sum0("total_bytes_billed").alias("bytes_billed"),
        sum0("total_slot_ms").alias("slot_ms"))


def team_of(labels: str = "labels"):
    """Value of the first ``team`` label, trimmed and lower-cased."""
    first = F.get(F.filter(labels, lambda l: l["key"] == "team"), 0)
    return F.lower(F.trim(first["value"]))


def cost_by_label_team(unified: DataFrame) -> DataFrame:
    return unified.groupBy(team_of().alias("team")).agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_distinct(norm_user()).alias("n_users"),
        sum0("total_bytes_billed").alias("bytes_billed"),
        sum0("total_slot_ms").alias("slot_ms"))


def statement_type_mix(unified: DataFrame) -> DataFrame:
    mix = unified.groupBy("project_id", "job_type", "statement_type").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        count_where(failed()).alias("n_failed"),
        count_where(F.col("cache_hit")).alias("n_cache_hits"),
        sum0("total_bytes_processed").alias("bytes_processed"))
    # Per-project totals come from the grouped rows, a few per project.
    totals = mix.groupBy("project_id").agg(F.sum("n_jobs").alias("_project_jobs"))
    return (mix.join(totals, "project_id")
            .withColumn("share_of_project", F.col("n_jobs") / F.col("_project_jobs"))
            .drop("_project_jobs"))


def workload_cost_rollup(unified: DataFrame) -> DataFrame:
    """Cost at statement type, job type, project and grand-total levels."""
    rolled = unified.rollup("project_id", "job_type", "statement_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_jobs"),
        count_where(failed()).alias("n_failed"),
        sum0("total_bytes_billed").alias("bytes_billed"),
        sum0("total_slot_ms").alias("slot_ms"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "project_id", "job_type",
                         "statement_type", "n_jobs", "n_failed", "bytes_billed", "slot_ms")


def reservation_utilization(unified: DataFrame) -> DataFrame:
    return (unified.groupBy("reservation_id", utc_day("creation_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.count_distinct(norm_user()).alias("n_users"),
                 F.sum("total_slot_ms").cast("bigint").alias("slot_ms"),
                 count_where(F.col("priority") == "BATCH").alias("n_batch"))
            .select("reservation_id", "day", "n_jobs", "n_users", "slot_ms",
                    (F.col("slot_ms") / F.lit(86400000.0)).alias("avg_slots"), "n_batch"))


def expensive_failures(unified: DataFrame) -> DataFrame:
    return (unified.where(failed())
            .groupBy("project_id", F.col("error_result.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_failed"),
                 F.count_distinct(norm_user()).alias("n_users"),
                 sum0("total_slot_ms").alias("wasted_slot_ms"),
                 sum0("total_bytes_processed").alias("wasted_bytes"),
                 F.max("creation_time").alias("last_failure")))


def script_parent_rollup(unified: DataFrame) -> DataFrame:
    children = unified.where(F.col("parent_job_id").isNotNull()).groupBy("parent_job_id").agg(
        F.count(F.lit(1)).alias("n_children"),
        count_where(failed()).alias("n_failed_children"),
        sum0("total_bytes_processed").alias("child_bytes"),
        sum0("total_slot_ms").alias("child_slot_ms"),
        F.min("start_time").alias("first_child_start"),
        F.max("end_time").alias("last_child_end"))
    parents = unified.select(F.col("job_id").alias("parent_job_id"),
                             norm_user().alias("parent_user"), F.lit(True).alias("_found"))
    return (children.join(parents, "parent_job_id", "left")
            .select("parent_job_id", F.coalesce("_found", F.lit(False)).alias("parent_found"),
                    "parent_user", "n_children", "n_failed_children", "child_bytes",
                    "child_slot_ms", "first_child_start", "last_child_end"))


def error_message_groups(unified: DataFrame) -> DataFrame:
    errs = unified.where(failed()).select(
        F.col("error_result.reason").alias("reason"),
        F.trim(F.regexp_replace("error_result.message", r"[0-9]+", "#")).alias("template"),
        "job_id", "user_email", "creation_time")
    return errs.groupBy("reason", "template").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_distinct(norm_user()).alias("n_users"),
        F.min("creation_time").alias("first_seen"),
        F.max("creation_time").alias("last_seen"),
        F.min("job_id").alias("example_job_id"))


def daily_active_users(unified: DataFrame) -> DataFrame:
    per_user_day = unified.groupBy(norm_user().alias("user"),
                                   utc_day("creation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    first = per_user_day.groupBy("user").agg(F.min("day").alias("first_day"))
    return (per_user_day.join(first, "user")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 count_where(F.col("day") == F.col("first_day")).alias("n_new_users"),
                 F.sum("n").cast("bigint").alias("n_jobs")))


def stuck_jobs(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("state") != "DONE").select(
        "job_id", "state", norm_user().alias("user"), "project_id", "statement_type",
        "creation_time", F.col("extracted_at").alias("last_seen"),
        hours_between("extracted_at", "creation_time").alias("age_hours"))


def slot_usage_by_hour(unified: DataFrame) -> DataFrame:
    """Each job's slot time spread over the UTC hours it ran, in proportion to
    the overlap; a job that starts and ends at the same instant puts all of it
    in that hour. A job spans few hours, so the per-job explode is bounded."""
    jobs = unified.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                         & F.col("total_slot_ms").isNotNull()
                         & (F.col("end_time") >= F.col("start_time")))
    s_us = F.unix_micros("start_time")
    e_us = F.unix_micros("end_time")
    hour_us = F.lit(3600 * 1000000)
    first_h = F.floor(s_us / hour_us)
    last_h = F.when(e_us > s_us, F.floor((e_us - 1) / hour_us)).otherwise(first_h)
    hours = jobs.select(
        "project_id", "reservation_id", "total_slot_ms",
        s_us.alias("s"), e_us.alias("e"),
        F.explode(F.sequence(first_h, last_h)).alias("h"))
    h0 = F.col("h") * hour_us
    overlap = F.least(F.col("e"), h0 + hour_us) - F.greatest(F.col("s"), h0)
    share = (F.when(F.col("e") == F.col("s"), F.col("total_slot_ms").cast("double"))
             .otherwise(F.col("total_slot_ms").cast("double") * overlap / (F.col("e") - F.col("s"))))
    shares = hours.select("project_id", "reservation_id",
                          F.timestamp_micros(h0).alias("hour_start"), share.alias("share"))
    return (shares.groupBy("project_id", "reservation_id", "hour_start")
            .agg(F.sum("share").alias("slot_ms"), F.count(F.lit(1)).alias("n_jobs"))
            .where(F.col("slot_ms") > 0)
            .select("project_id", "reservation_id", "hour_start", "slot_ms",
                    (F.col("slot_ms") / F.lit(3600000.0)).alias("avg_slots"), "n_jobs"))
