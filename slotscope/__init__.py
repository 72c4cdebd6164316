"""slotscope: a warehouse workload advisor built on Spark.

It lands job-history and catalog extracts as Parquet, unifies them into one
row per job and one current catalog, and derives query patterns, table and
column usage, cost breakdowns, lineage and ranked recommendations, plus
summaries of the advisor's own run logs. Every job is a DataFrame plan.
"""

__all__ = ["schemas", "session"]
