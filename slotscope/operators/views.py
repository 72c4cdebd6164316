"""Materialized views that would answer many query patterns.

A pattern that groups and aggregates has a shape: the tables it reads and how it
joins them, the expressions and filter columns that a view must keep apart (its
dimensions), and its aggregates (its measures). A view answers every pattern over
the same join whose dimensions it has; measures only widen it, so it gets all that
those patterns ask for. Sums, counts, minima and maxima of a view's groups give those of
greater groups, a mean comes from a sum and a count, and a count of distinct values from a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import sum0, table_fqn
from slotscope.operators.columns import split_outside
from slotscope.session import saved

SELECT_LIST = r"^select (.*?) from "
#: The joined tables with their aliases and conditions.
SOURCES = r" from (.*?)(?: where | group by | having | order by | limit |$)"
CONDITIONS = r" where (.*?)(?: group by | having | order by | limit |$)"
AGGREGATE = r"\b((?:count|sum|min|max|avg) ?\([^()]*\))"
AGGREGATE_NAME = r"\b((?:count|sum|min|max|avg)) ?\("
DISTINCT = r"^count ?\( ?distinct (.*)\)$"
NAME = r"([a-z_][a-z0-9_.]*)"
#: What a view of plain groups can't answer.
OTHER_FORMS = r"\b(?:union|over|with|rollup|cube|grouping|qualify|unnest)\b|select .*\bselect\b|^select distinct|\* ?,|, ?\*|select \*"


def last_name(name: Column) -> Column:
    return F.element_at(F.split(name, r"\."), -1)


def pattern_shapes(patterned: DataFrame, columns: DataFrame) -> DataFrame:
    """(pattern_id, tables, sources, dimensions, measures) of the patterns that a view could answer.

    Names lose their qualifiers where there is one table. Expressions with a literal
    are left out, because patterns don't tell its value.
    """
    tables = F.array_sort(F.array_distinct(F.transform("referenced_tables", table_fqn)))
    texts = patterned.where((F.col("statement_type") == "SELECT") & F.col("pattern").rlike(AGGREGATE)
                            & ~F.col("pattern").rlike(OTHER_FORMS)).groupBy("pattern_id").agg(
        F.max(F.struct("pattern", tables.alias("tables"))).alias("p")).select("pattern_id", "p.*").where(F.size("tables") > 0)
    owned = columns.groupBy(F.concat_ws(".", "project_id", "dataset_id", "table_name").alias("table")).agg(
        F.collect_set(F.lower("column_name")).alias("names"))
    known = texts.select("pattern_id", F.explode("tables").alias("table")).join(owned, "table").groupBy("pattern_id").agg(
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))
    one = F.size("tables") == 1
    text = F.when(one, F.regexp_replace(F.regexp_extract("pattern", SELECT_LIST, 1), r"\b\w+\.", "")) \
        .otherwise(F.regexp_extract("pattern", SELECT_LIST, 1))
    items = F.transform(split_outside(text, ","), lambda i: F.trim(F.regexp_replace(i, r" as \w+ ?$", "")))
    found = texts.join(known, "pattern_id").select(
        "pattern_id", "tables", "names", "pattern", items.alias("items"),
        F.when(one, "").otherwise(F.regexp_extract("pattern", SOURCES, 1)).alias("sources"),
        F.regexp_extract_all("pattern", F.lit(AGGREGATE), 1).alias("aggregates"),
        F.regexp_extract_all(F.regexp_extract("pattern", CONDITIONS, 1), F.lit(NAME), 1).alias("conditions"))
    # An aggregate of a nested expression isn't taken apart.
    found = found.where(F.size("aggregates") == F.size(F.regexp_extract_all("pattern", F.lit(AGGREGATE_NAME), 1)))
    bare = F.transform("aggregates", lambda a: F.when(one, F.regexp_replace(a, r"\b\w+\.", "")).otherwise(a))
    groups = F.filter("items", lambda i: ~i.rlike(AGGREGATE))
    filters = F.transform(F.filter("conditions", lambda c: F.array_contains("names", last_name(c))),
                          lambda c: F.when(one, last_name(c)).otherwise(c))
    counted = F.transform(F.filter(bare, lambda a: a.rlike(DISTINCT)), lambda a: F.regexp_extract(a, DISTINCT, 1))
    plain = F.filter(bare, lambda a: ~a.rlike(DISTINCT))
    measures = F.flatten(F.transform(plain, lambda a: F.when(a.startswith("avg"), F.array(
        F.regexp_replace(a, "^avg", "sum"), F.regexp_replace(a, "^avg", "count"))).otherwise(F.array(a))))
    shapes = found.select("pattern_id", "tables", "sources",
                          F.array_sort(F.array_distinct(F.concat(groups, filters, counted))).alias("dimensions"),
                          F.array_sort(F.array_distinct(measures)).alias("measures"))
    return shapes.where(~F.exists(F.concat("dimensions", "measures"), lambda e: e.contains("?")))


def materialized_view_candidates(patterned: DataFrame, columns: DataFrame, per_join: int = 3) -> DataFrame:
    """Up to ``per_join`` views over each join, the one that saves most first.

    Each next view is chosen by what it adds, so no pattern counts twice. ``saved_bytes``
    and ``saved_slot_ms`` are what the answered patterns cost so far; reading the view
    itself would take a part of that.
    """
    cost = patterned.groupBy("pattern_id").agg(F.count(F.lit(1)).alias("runs"), sum0("total_bytes_processed").alias("bytes"),
                                               sum0("total_slot_ms").alias("slot_ms"))
    join, shape = ["tables", "sources"], ["tables", "sources", "dimensions"]
    shapes = saved(pattern_shapes(patterned, columns).join(cost, "pattern_id"))
    views = saved(shapes.select(*shape).distinct().withColumn("view", F.xxhash64(F.to_json(F.struct(*shape)))))
    # A view can only answer a pattern if it has the pattern's first dimension, so only those meet.
    first = F.coalesce(F.get("dimensions", F.lit(0)), F.lit("")).alias("key")
    offered = views.select("view", *join, F.col("dimensions").alias("has"),
                           F.explode(F.array_union("dimensions", F.array(F.lit("")))).alias("key"))
    answers = saved(shapes.select("*", first).join(offered, [*join, "key"]).where(
        F.size(F.array_except("dimensions", "has")) == 0).select(
        "view", *join, "measures", "pattern_id", "runs", "bytes", "slot_ms"))
    chosen = None
    for place in range(1, per_join + 1):
        gains = answers.groupBy("view", *join).agg(
            F.lit(place).alias("place"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("measures")))).alias("measures"),
            F.array_sort(F.collect_list("pattern_id")).alias("pattern_ids"),
            F.count(F.lit(1)).alias("n_patterns"), F.sum("runs").alias("n_runs"), F.sum("bytes").alias("saved_bytes"),
            F.sum("slot_ms").alias("saved_slot_ms"))
        order = Window.partitionBy(*join).orderBy(F.col("saved_bytes").desc(), "view")
        best = saved(gains.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n", *join))
        chosen = best if chosen is None else chosen.unionByName(best)
        taken = best.select(F.explode("pattern_ids").alias("pattern_id"))
        answers = saved(answers.join(taken, "pattern_id", "left_anti"))
    return chosen.join(views, "view").select(*shape, "measures", "place", "pattern_ids", "n_patterns", "n_runs", "saved_bytes",
                                             "saved_slot_ms")
