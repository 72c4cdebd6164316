"""Table lineage and co-usage graphs.

Graphs are edge DataFrames; iterative algorithms (reachability, PageRank,
connected components) run one join-and-aggregate per round and checkpoint
their state to the shared checkpoint folder every few rounds, so lineage
stays short and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.common import norm_user, table_fqn
from slotscope.operators.components import connected_components
from slotscope.operators.similar_sets import similar_sets
from slotscope.session import saved

CHECKPOINT_EVERY = 4


def lineage_edges(unified: DataFrame) -> DataFrame:
    """Edges source -> target from successful jobs writing a named table."""
    writers = unified.where(
        (F.col("state") == "DONE") & F.col("error_result").isNull()
        & F.col("destination_table").isNotNull()
        & ~F.col("destination_table.dataset_id").startswith("_"))
    per_source = writers.select(
        "job_id", "creation_time", "user_email", table_fqn("destination_table").alias("target"),
        F.explode(F.array_distinct(F.transform("referenced_tables", table_fqn))).alias("source"))
    per_source = per_source.where(F.col("source").isNotNull() & (F.col("source") != F.col("target")))
    return per_source.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.min("creation_time").alias("first_job"),
        F.max("creation_time").alias("last_job"),
        F.count_distinct(norm_user()).alias("n_users"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(ancestor, descendant, min_hops) for every pair joined by a path.

    Breadth-first from all sources at once: each round extends the pairs
    found in the previous round by one edge and keeps only pairs not seen
    before, so each pair is found at its shortest distance. Cycles end
    because no new pair appears. Tables go as numbers, since the paths of a
    round are many more than the pairs they join.
    """
    named = edges.select("source", "target").where(F.col("source") != F.col("target")).distinct().checkpoint()
    tables = (named.select(F.col("source").alias("table")).unionByName(named.select(F.col("target").alias("table")))
              .distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint())

    def numbers(end: str) -> DataFrame:
        return tables.select(F.col("table").alias(end), F.col("number").alias(f"{end}_number"))

    e = named.join(numbers("source"), "source").join(numbers("target"), "target").select(
        F.col("source_number").alias("source"), F.col("target_number").alias("target")).checkpoint()
    known = e.select(F.col("source").alias("ancestor_number"), F.col("target").alias("descendant_number"),
                     F.lit(1).alias("min_hops"))
    frontier = known
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(e, frontier["descendant_number"] == e["source"])
                .select("ancestor_number", F.col("target").alias("descendant_number"))
                .where(F.col("ancestor_number") != F.col("descendant_number")).distinct())
        new = step.join(known, ["ancestor_number", "descendant_number"], "left_anti").withColumn(
            "min_hops", F.lit(hops)).checkpoint()
        if new.isEmpty():
            break
        known = known.unionByName(new)
        if hops % CHECKPOINT_EVERY == 0:
            known = known.checkpoint()
        frontier = new
    return known.join(numbers("ancestor"), "ancestor_number").join(numbers("descendant"), "descendant_number").select(
        "ancestor", "descendant", "min_hops")


def downstream_impact(edges: DataFrame, closure: DataFrame) -> DataFrame:
    nodes = (edges.select(F.col("source").alias("table"))
             .unionByName(edges.select(F.col("target").alias("table"))).distinct())
    down = closure.groupBy(F.col("ancestor").alias("table")).agg(
        F.count(F.lit(1)).alias("n_downstream"), F.max("min_hops").alias("max_depth"))
    up = closure.groupBy(F.col("descendant").alias("table")).agg(F.count(F.lit(1)).alias("n_upstream"))
    direct = edges.groupBy(F.col("source").alias("table")).agg(
        F.count_distinct("target").alias("n_direct"))
    def z(c, t="bigint"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    return (nodes.join(down, "table", "left").join(up, "table", "left").join(direct, "table", "left")
            .select("table", z("n_downstream"), z("n_upstream"), z("max_depth", "int"), z("n_direct")))


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6,
             max_rounds: int = 1000, check_every: int = 5) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    Power iteration. Each round reads the ranks twice, so each is checkpointed,
    and every ``check_every`` rounds the L1 change of the last one is measured. The remaining
    error is at most change * d / (1 - d), and iteration stops once that is
    below ``rel_tol`` times the smallest possible rank (1 - d) / N. Ranks sum
    to 1.
    """
    e = edges.select("source", "target").distinct().checkpoint()
    nodes = (e.select(F.col("source").alias("table")).unionByName(
        e.select(F.col("target").alias("table"))).distinct()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("table", F.lit(None).cast("double").alias("rank"),
                            F.lit(0).cast("bigint").alias("in_degree"),
                            F.lit(0).cast("bigint").alias("out_degree"))
    out_deg = e.groupBy(F.col("source").alias("table")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("target").alias("table")).agg(F.count(F.lit(1)).alias("in_degree"))
    deg = (nodes.join(out_deg, "table", "left").join(in_deg, "table", "left")
           .select("table", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                   F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))).checkpoint()
    links = e.join(deg.select(F.col("table").alias("source"), "out_degree"), "source").checkpoint()
    ranks = deg.select("table", F.lit(1.0 / n).alias("rank"), "out_degree")
    stop_change = rel_tol * (1 - damping) / n * (1 - damping) / damping

    def step(r: DataFrame) -> DataFrame:
        dangling = r.where(F.col("out_degree") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = (links.join(r.select(F.col("table").alias("source"), "rank"), "source")
                  .groupBy(F.col("target").alias("table"))
                  .agg(F.sum(F.col("rank") / F.col("out_degree")).alias("inflow")))
        return (deg.join(inflow, "table", "left")
                .select("table", "out_degree",
                        (F.lit((1 - damping) / n)
                         + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n)))
                        .alias("rank")))

    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank has not converged after {rounds} rounds")
        for _ in range(check_every - 1):
            ranks = step(ranks).checkpoint()
        before = ranks
        ranks = step(before).checkpoint()
        rounds += check_every
        change = (ranks.join(before.select("table", F.col("rank").alias("old")), "table")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        if change <= stop_change:
            break
    return ranks.join(deg.select("table", "in_degree"), "table").select(
        "table", "rank", "in_degree", "out_degree")


def co_usage_components(query_jobs: DataFrame) -> DataFrame:
    """Connected components of tables read together by one QUERY job.

    Each job links its tables to its smallest table (a star), which connects
    the same tables as linking every pair, with one link per table instead
    of one per pair.
    """
    names = query_jobs.select(F.array_distinct(F.filter(
        F.transform("referenced_tables", table_fqn), lambda x: x.isNotNull())).alias("ts"))
    names = names.where(F.size("ts") >= 1)
    nodes = names.select(F.explode("ts").alias("table")).distinct()
    hub = names.where(F.size("ts") >= 2).select(F.array_min("ts").alias("a"), "ts")
    links = hub.select("a", F.explode("ts").alias("b")).where(F.col("a") != F.col("b")).distinct()
    found = connected_components(links.checkpoint())
    labels = nodes.join(found.withColumnRenamed("node", "table"), "table", "left").select(
        "table", F.coalesce("component", "table").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("table", "component", "component_size")


def user_similarity(user_tables: DataFrame, min_tables: int = 5, threshold: float = 0.5) -> DataFrame:
    """Pairs of users whose table sets have Jaccard similarity >= threshold.

    Exact: every two users are compared, a block of users with a block of
    users at a time. Tables go there as numbers, given to them once.
    """
    ut = user_tables.select("user", "table").where(F.col("user").isNotNull()).distinct()
    numbers = saved(ut.select("table").distinct().withColumn("number", F.monotonically_increasing_id()))
    sets = (ut.join(numbers, "table").groupBy("user").agg(F.collect_list("number").alias("items"))
            .where(F.size("items") >= min_tables))
    found = similar_sets(sets.select(F.col("user").alias("id"), "items", F.array(F.lit(0).cast("bigint")).alias("keys")),
                         threshold)
    return found.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("similarity").alias("jaccard"),
                        "n_shared")


def dataset_lineage_edges(edges: DataFrame) -> DataFrame:
    """Table lineage rolled up to datasets (``project.dataset``), counting the
    table edges and jobs behind each dataset edge; edges inside one dataset
    are kept, since they show internal pipelines."""
    ds = F.regexp_extract("source", r"^([^.]*\.[^.]*)\.", 1)
    dt_ = F.regexp_extract("target", r"^([^.]*\.[^.]*)\.", 1)
    return (edges.select(ds.alias("source_dataset"), dt_.alias("target_dataset"), "n_jobs",
                         "first_job", "last_job")
            .groupBy("source_dataset", "target_dataset")
            .agg(F.count(F.lit(1)).alias("n_table_edges"),
                 F.sum("n_jobs").cast("bigint").alias("n_jobs"),
                 F.min("first_job").alias("first_job"), F.max("last_job").alias("last_job")))
