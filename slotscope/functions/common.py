"""Small column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_user(c: str | Column = "user_email") -> Column:
    """User identity: e-mail trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def table_fqn(ref: str | Column) -> Column:
    """``project.dataset.table`` of a table-reference struct."""
    r = col_(ref)
    return F.when(r.isNotNull(), F.concat_ws(".", r["project_id"], r["dataset_id"], r["table_id"]))


def catalog_fqn(prefix: str = "") -> Column:
    """``project.dataset.table`` of catalog name columns."""
    return F.concat_ws(".", F.col(prefix + "project_id"), F.col(prefix + "dataset_id"),
                       F.col(prefix + "table_name"))


def utc_day(c: str | Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is UTC)."""
    return F.to_date(col_(c))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    diff_us = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return F.floor(diff_us / F.lit(1000)).cast("bigint")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(1e6)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(3.6e9)


def sum0(c: str | Column) -> Column:
    """Sum ignoring nulls, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast("bigint")


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def failed() -> Column:
    """A job failed when it carries an error result."""
    return F.col("error_result").isNotNull()


def rank_at(sorted_values: Column, p: float) -> Column:
    """Value at rank ceil(p * n) of an ascending array (rank 1 = smallest)."""
    n = F.size(sorted_values)
    k = F.greatest(F.ceil(F.lit(p) * n), F.lit(1)).cast("int")
    return F.element_at(sorted_values, k)
