"""What queries on a table were like before and after its definition changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import count_where, failed, utc_day
from slotscope.operators.unify import TABLE_KEY
from slotscope.session import saved


def definition_changes(table_snapshots: DataFrame) -> DataFrame:
    """Neighbouring snapshots of a table that differ in text, kind or layout, under the newer one's run."""
    order = Window.partitionBy(*TABLE_KEY).orderBy("snapshot_run_id")
    layout = F.struct("partition_column", "clustering_columns")
    rest = F.struct(F.sha2("ddl", 256).alias("ddl"), "table_type")
    once = table_snapshots.dropDuplicates(["snapshot_run_id", *TABLE_KEY]).select(
        *TABLE_KEY, "snapshot_run_id", "snapshot_time", layout.alias("layout"), rest.alias("rest"))
    pairs = once.withColumns({f"old_{c}": F.lag(c).over(order) for c in ("snapshot_run_id", "snapshot_time", "layout", "rest")})
    layout_changed = ~F.col("layout").eqNullSafe(F.col("old_layout"))
    return pairs.where(F.col("old_snapshot_run_id").isNotNull()
                       & (layout_changed | ~F.col("rest").eqNullSafe(F.col("old_rest")))).select(
        *TABLE_KEY, "snapshot_run_id", F.col("old_snapshot_time").alias("old_time"),
        F.col("snapshot_time").alias("new_time"), layout_changed.alias("layout_changed"))


def definition_change_effect(query_jobs: DataFrame, table_snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Counts, failures and mean bytes of the queries up to ``days`` before and after each change.

    Changes meet jobs by table and day, so that a busy table's jobs are spread over tasks.
    """
    changes = saved(definition_changes(table_snapshots))
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    sides = changes.select(*TABLE_KEY, "snapshot_run_id", F.inline(F.array(
        F.struct(F.lit("before").alias("side"), (F.col("old_time") - span).alias("since"), F.col("old_time").alias("until")),
        F.struct(F.lit("after").alias("side"), F.col("new_time").alias("since"), (F.col("new_time") + span).alias("until")))))
    by_day = sides.withColumn("day", F.explode(F.sequence(utc_day("since"), utc_day("until"))))
    reads = query_jobs.select("creation_time", "total_bytes_processed", failed().alias("failed"),
                              utc_day("creation_time").alias("day"), F.explode(F.array_distinct("referenced_tables")).alias("t")) \
        .select("*", "t.project_id", "t.dataset_id", F.col("t.table_id").alias("table_name"))
    met = by_day.join(reads, [*TABLE_KEY, "day"]).where(
        (F.col("creation_time") >= F.col("since")) & (F.col("creation_time") < F.col("until")))
    key = [*TABLE_KEY, "snapshot_run_id"]
    found = met.groupBy(*key).agg(*[measure for side in ("before", "after") for own in [F.col("side") == side] for measure in (
        count_where(own).alias(f"n_{side}"), count_where(own & F.col("failed")).alias(f"failed_{side}"),
        F.avg(F.when(own, F.col("total_bytes_processed"))).alias(f"mean_bytes_{side}"))])
    counts = ["n_before", "n_after", "failed_before", "failed_after"]
    return changes.join(found, key, "left").select(
        *key, "old_time", "new_time", "layout_changed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "mean_bytes_before", "mean_bytes_after")
