"""Ranked recommendations built from patterns, table usage and filter usage.

Rules (impact orders candidates; it is not a predicted saving):

* ``repeated_query``: a pattern with at least ``min_share`` of all runs;
  impact = bytes it scanned.
* ``unused_table``: a current catalog table no QUERY job read; impact =
  its row count. "Unused" means "not referenced in this job log" and is never
  grounds for dropping a table automatically.
* ``filter_column``: each table's most-filtered column by bytes (ties to the
  smaller name); impact = bytes of the queries filtering on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.operators.ranking import number_sorted
from slotscope.operators.unify import TABLE_KEY

RECOMMENDATION_COLUMNS = ["rule", "subject", "impact", "rule_rank"]


def build_recommendations(patterns: DataFrame, usage: DataFrame, filter_usage: DataFrame,
                          current_tables: DataFrame, min_share: float = 0.01) -> DataFrame:
    total_runs = patterns.agg(F.sum("n_runs")).scalar()
    repeated = patterns.where(F.col("n_runs") >= F.lit(min_share) * total_runs).select(
        F.lit("repeated_query").alias("rule"), F.col("pattern").alias("subject"),
        F.col("total_bytes").alias("impact"))
    unused = (current_tables.join(usage.select(*TABLE_KEY), TABLE_KEY, "left_anti")
              .select(F.lit("unused_table").alias("rule"),
                      F.concat_ws(".", *TABLE_KEY).alias("subject"),
                      F.col("row_count").alias("impact")))
    w = Window.partitionBy(*TABLE_KEY).orderBy(F.col("total_bytes").desc(),
                                               F.col("column_name").asc())
    best = (filter_usage.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(F.lit("filter_column").alias("rule"),
                    F.concat_ws(".", *TABLE_KEY, "column_name").alias("subject"),
                    F.col("total_bytes").alias("impact")))
    rows = repeated.unionByName(unused).unionByName(best)
    # Spark compares strings by their UTF-8 bytes, which is the byte order asked for.
    ranked = number_sorted(rows, "rule", [F.col("impact").desc_nulls_last(),
                                          F.col("subject").asc()], "rule_rank")
    return ranked.select(*RECOMMENDATION_COLUMNS)


def recommendation_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What is new, resolved or kept between two recommendation tables."""
    old = previous.select("rule", "subject", F.col("rule_rank").alias("old_rank"),
                          F.col("impact").alias("old_impact"), F.lit(True).alias("_old"))
    new = current.select("rule", "subject", F.col("rule_rank").alias("new_rank"),
                         F.col("impact").alias("new_impact"), F.lit(True).alias("_new"))
    both = old.join(new, ["rule", "subject"], "full_outer")
    change = (F.when(F.col("_old").isNull(), "new")
              .when(F.col("_new").isNull(), "resolved").otherwise("kept"))
    return both.select("rule", "subject", change.alias("change"), "old_rank", "new_rank",
                       "old_impact", "new_impact")
