"""Scans of the advisor's input tables, always with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotscope import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name through its declared schema.

    Filters and projections applied later reach the Parquet scan, so a job
    that needs three columns reads three columns.
    """
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(tables_dir, name))


#: Columns without which the rows of a table can't be told apart or placed in time.
KEYS = {
    "query_jobs": ("job_id", "extract_run_id", "creation_time"),
    "table_snapshots": ("snapshot_run_id", "project_id", "dataset_id", "table_name"),
    "column_snapshots": ("snapshot_run_id", "project_id", "dataset_id", "table_name", "column_name"),
}


def map_columns(df: DataFrame, schema: StructType, mapping: Mapping[str, str] | None = None,
                keys: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns and types of ``schema``.

    ``mapping`` gives the SQL expression over ``df`` for a column of ``schema``;
    other columns are taken by name, and are null where ``df`` lacks them.
    A missing column of ``keys`` is an error, as is a mapping for an unknown one.
    """
    mapping, present = dict(mapping or {}), {c.lower() for c in df.columns}
    if unknown := sorted(set(mapping) - set(schema.names)):
        raise ValueError(f"mapped columns that the table doesn't have: {', '.join(unknown)}")
    if missing := [k for k in keys if k not in mapping and k.lower() not in present]:
        raise ValueError(f"no source column for {', '.join(missing)}")
    return df.select(*[
        (F.expr(mapping[f.name]) if f.name in mapping else F.col(f.name) if f.name.lower() in present
         else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def rename_columns(df: DataFrame, schema: StructType, mapping: Mapping[str, str],
                   required: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns and types of ``schema``, by a mapping from them to those of ``df``.

    Columns of ``schema`` without a mapping are null and columns of ``df`` outside of it
    are ignored, whatever their names. A mapping that leaves out a ``required`` column,
    or names one that either side lacks, is an error.
    """
    if missing := [c for c in required if c not in mapping]:
        raise ValueError(f"no source column for {', '.join(missing)}")
    if unknown := sorted(set(mapping) - set(schema.names)):
        raise ValueError(f"mapped columns that the table doesn't have: {', '.join(unknown)}")
    if absent := sorted(set(mapping.values()) - set(df.columns)):
        raise ValueError(f"the source has no column {', '.join(absent)}")
    return df.select(*[(F.col(f"`{mapping[f.name]}`") if f.name in mapping else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, name: str, source: str, mapping: Mapping[str, str] | None = None,
                **options: str) -> DataFrame:
    """Input table ``name`` (such as query_jobs or table_snapshots) from any Spark source.

    ``source`` is the format, such as parquet, json or jdbc, and ``options``
    are its own, ``path`` included. See :func:`map_columns` for ``mapping``.
    """
    return map_columns(spark.read.format(source).options(**options).load(), schemas.BY_NAME[name], mapping,
                       KEYS.get(name, ()))
