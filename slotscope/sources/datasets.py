"""Catalog metadata read from stored datasets themselves, in any format Spark reads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope import schemas
from slotscope.sources.landing import names_in


def datasets_in(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of every dataset in a folder by its name, which leaves out the ending."""
    folder = folder.rstrip("/")
    return {name.rsplit(".", 1)[0]: f"{folder}/{name}" for name in names_in(spark, folder)}


def source_catalog(spark: SparkSession, datasets: Mapping[str, str], source: str = "parquet",
                   **options: str) -> DataFrame:
    """One row for each top-level column of each dataset, with the dataset's row count.

    ``datasets`` maps names to paths, ``source`` is their format and ``options`` are the
    format's. All rows are counted by one job. A dataset that can't be read is an error.
    """
    stored = {name: spark.read.format(source).options(**options).load(path) for name, path in datasets.items()}
    columns = [(name.lower(), field.name.lower(), place, field.dataType.simpleString())
               for name, data in stored.items() for place, field in enumerate(data.schema.fields, 1)]
    known = spark.createDataFrame(columns, "table_name string, column_name string, ordinal_position int, data_type string")
    if not stored:
        return known.withColumn("row_count", F.lit(0).cast("long"))
    counts = reduce(DataFrame.unionByName, (data.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.lower()).alias("table_name"), "row_count") for name, data in stored.items()))
    return known.join(counts, "table_name").select(*[field.name for field in schemas.SOURCE_CATALOG.fields])
