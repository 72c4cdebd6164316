"""Column-level lineage of write jobs.

A write job's pattern is cut into pairs of a written column and the expression
it gets:

* ``INSERT ... SELECT`` pairs the listed columns, or else the target table's
  columns in catalog order, with the select expressions, by position;
* ``CREATE TABLE ... AS SELECT`` names each column by the expression's alias or
  last identifier;
* ``UPDATE`` and ``MERGE`` give one pair per assignment, and ``MERGE ... INSERT``
  pairs its columns with its values.

A source column feeds a written column when the expression names it (as an
identifier that is not a function call) and one of the job's source tables has
it in the current catalog. A star, and ``INSERT ROW``, pass on the columns of
all source tables under their own names. Patterns hold no literals and no
comments, so those never match.

The log lists the written table of a MERGE or UPDATE among the tables read. It
is a source of itself where it is the only one or the text names it again, and
else for the columns that an expression takes from the written row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscope.functions.common import table_fqn

INSERT_COLUMNS = r"^insert (?:into |overwrite )?(?:table )?[^\s(]+ ?\(([^)]*)\)"
#: Header and query where parentheses enclose the whole query.
ENCLOSED_QUERY = r"^(create [^()]*?(?:\([^()]*\)[^()]*?)? as|insert [^()]*?(?:\([^()]*\))?) ?\(((?:select|with) .*)\)$"
ASSIGNMENT = r"^ ?(?:\w+\.)*(\w+) ?=(.*)$"
MERGE_CLAUSE = r" when (?=(?:not )?matched)"
MERGE_INSERT = r" then insert ?\(([^)]*)\) ?values ?\((.*)\)"
STAR = r"^ ?(?:distinct )?(?:\w+\.)*\*"
STAR_EXCEPT = r"\* ?except ?\(([^)]*)\)"
IDENT_NOT_CALL = r"([a-z_][a-z0-9_]*)(?![a-z0-9_]*\s*\()"
ALIAS = r" as ([a-z_][a-z0-9_]*) ?$"
LAST_IDENT = r"([a-z_][a-z0-9_]*) ?$"
#: The written table's alias in an UPDATE or MERGE.
TARGET_ALIAS = r"^(?:update|merge(?: into)?) [^\s(]+ (?:as )?(\w+) (?:set|using)\b"
PAIRS = "array<struct<target:string,position:int,expr:string>>"


def _nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def split_outside(text: Column, separator: str) -> Column:
    """Split ``text`` at each ``separator`` that stands outside all parentheses."""

    def is_open(part: Column) -> Column:
        return F.length(F.translate(part, ")", "")) > F.length(F.translate(part, "(", ""))

    def add(done: Column, piece: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.concat(last, F.lit(separator), piece)))
        return F.when((F.size(done) > 0) & is_open(last), joined).otherwise(F.concat(done, F.array(piece)))

    return F.aggregate(F.split(text, re.escape(separator)), F.array().cast("array<string>"), add)


def _names(text: Column) -> Column:
    return F.transform(F.split(text, ","), lambda c: F.trim(c))


def _pair(target: Column, position: Column, expr: Column) -> Column:
    return F.struct(target.alias("target"), position.cast("int").alias("position"), expr.alias("expr"))


def _assignments(text: Column) -> Column:
    return F.transform(split_outside(text, ","), lambda a: _pair(
        F.regexp_extract(a, ASSIGNMENT, 1), F.lit(None), F.regexp_extract(a, ASSIGNMENT, 2)))


def _own_name(expr: Column) -> Column:
    return F.coalesce(_nullif_empty(F.regexp_extract(expr, ALIAS, 1)),
                      _nullif_empty(F.regexp_extract(expr, LAST_IDENT, 1)))


def select_lists(pattern: Column) -> Column:
    """The select expressions of an INSERT or CREATE TABLE, one list for each branch of a UNION."""
    text = F.when(pattern.rlike(r"^[^(]* as with "), pattern).otherwise(
        F.regexp_replace(pattern, ENCLOSED_QUERY, "$1 $2"))
    parts = split_outside(text, " select ")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)),
                       lambda part: split_outside(F.get(split_outside(part, " from "), F.lit(0)), ","))


def select_pairs(lists: Column, listed: Column, creates: Column) -> Column:
    """Pairs of the select lists; the target is null where only the position tells the column."""

    def pairs(branch: Column) -> Column:
        by_name = F.exists(branch, lambda e: e.rlike(STAR))
        return F.transform(branch, lambda e, i: _pair(
            F.when(by_name, _own_name(e)).when(listed.isNotNull(), F.get(listed, i))
            .when(creates, _own_name(F.get(F.get(lists, F.lit(0)), i))), i + 1, e))

    return F.flatten(F.transform(lists, pairs))


def merge_pairs(pattern: Column) -> Column:
    """Pairs of all UPDATE and INSERT clauses of a MERGE."""

    def pairs(clause: Column) -> Column:
        columns = _names(F.regexp_extract(clause, MERGE_INSERT, 1))
        values = split_outside(F.regexp_extract(clause, MERGE_INSERT, 2), ",")
        return F.when(clause.contains(" then update set "),
                      _assignments(F.regexp_extract(clause, " then update set (.*)$", 1))) \
            .when(clause.rlike(" then insert row"), F.array(_pair(F.lit(None).cast("string"), F.lit(None), F.lit("*")))) \
            .when(clause.rlike(MERGE_INSERT), F.transform(values, lambda e, i: _pair(F.get(columns, i), i + 1, e))) \
            .otherwise(F.array().cast(PAIRS))

    return F.flatten(F.transform(F.split(pattern, MERGE_CLAUSE), pairs))


def update_pairs(pattern: Column) -> Column:
    text = F.regexp_extract(pattern, "^update .*? set (.*)$", 1)
    for end in (" where ", " from "):
        text = F.get(split_outside(text, end), F.lit(0))
    return _assignments(text)


def reads_itself(pattern: Column, target: Column, sources: Column) -> Column:
    """Whether the written table is the only source or named again after it is written."""
    name = F.concat(F.lit(r"(?<![\w.-])\Q"), F.lower(target), F.lit(r"\E(?![\w-])"))
    return (F.size(F.array_compact(sources)) == 1) | (F.regexp_count(pattern, name) > 1)


def own_prefix(pattern: Column, target: Column) -> Column:
    """Regular expression of what stands before a column of the written row."""
    alias = F.coalesce(_nullif_empty(F.regexp_extract(pattern, TARGET_ALIAS, 1)),
                       F.lower(F.element_at(F.split(target, r"\."), -1)))
    return F.concat(F.lit(r"(?<![\w.])(?:\Q"), alias, F.lit(r"\E\.)"),
                    F.when(pattern.startswith("update "), "?").otherwise(""))


def column_lineage(patterned: DataFrame, current_columns: DataFrame) -> DataFrame:
    """Source columns of every written column, with the number of jobs and the last one's time.

    ``current_columns`` needs project_id, dataset_id, table_name, column_name and ordinal_position.
    """
    writes = patterned.where((F.col("state") == "DONE") & F.col("error_result").isNull()
                             & F.col("destination_table").isNotNull()
                             & ~F.col("destination_table.dataset_id").startswith("_"))
    shaped = writes.select(
        "job_id", "creation_time", table_fqn("destination_table").alias("target_table"),
        F.array_distinct(F.transform("referenced_tables", table_fqn)).alias("source_tables"),
        F.translate("pattern", "`", "").alias("p")) \
        .withColumns({"whole": reads_itself(F.col("p"), F.col("target_table"), F.col("source_tables")),
                      "own": own_prefix(F.col("p"), F.col("target_table"))})
    listed = F.regexp_extract("p", INSERT_COLUMNS, 1)
    p = F.col("p")
    shaped = shaped.withColumn("listed", F.when(listed != "", _names(listed))) \
        .withColumn("lists", F.when(p.rlike("^(?:insert|create) "), select_lists(p)))
    pairs = shaped.select(
        "job_id", "creation_time", "target_table", "source_tables", "listed", "whole", "own",
        F.explode(F.when(p.startswith("merge "), merge_pairs(p)).when(p.startswith("update "), update_pairs(p))
                  .otherwise(select_pairs(F.col("lists"), F.col("listed"), p.startswith("create ")))).alias("pair")) \
        .select("*", "pair.*").drop("pair")

    catalog = current_columns.select(
        F.concat_ws(".", "project_id", "dataset_id", "table_name").alias("source_table"),
        F.col("column_name").alias("source_column"), F.lower("column_name").alias("token"), "ordinal_position")
    placed = catalog.select(F.col("source_table").alias("target_table"), F.col("ordinal_position").alias("position"),
                            F.col("token").alias("placed"))
    tokens = pairs.join(placed, ["target_table", "position"], "left").select(
        "job_id", "creation_time", "target_table", "source_tables", "listed", "whole", "own", "expr",
        _nullif_empty(F.coalesce("target", "placed")).alias("target_column"),
        F.explode(F.when(F.col("expr").rlike(STAR), F.array(F.lit("*"))).otherwise(F.array_distinct(
            F.regexp_extract_all(F.regexp_replace("expr", ALIAS, ""), F.lit(IDENT_NOT_CALL), 1)))).alias("token"))
    sources = tokens.withColumn("source_table", F.explode("source_tables")).drop("source_tables").where(
        F.col("source_table").isNotNull() & (
            (F.col("source_table") != F.col("target_table")) | F.col("whole")
            | F.when(F.col("token") != "*", F.regexp_like("expr", F.concat("own", "token", F.lit(r"(?!\w)"))))))
    named = sources.where("token != '*' and target_column is not null").join(catalog, ["source_table", "token"])
    starred = sources.where("token = '*'").drop("token", "target_column").join(catalog, "source_table") \
        .withColumn("target_column", F.col("token")) \
        .where(F.coalesce(F.array_contains("listed", F.col("token")), F.lit(True))
               & ~F.array_contains(_names(F.regexp_extract("expr", STAR_EXCEPT, 1)), F.col("token")))
    return named.unionByName(starred).groupBy("target_table", "target_column", "source_table", "source_column").agg(
        F.count_distinct("job_id").alias("n_jobs"), F.max("creation_time").alias("last_job"))
