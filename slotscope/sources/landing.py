"""The landing area, its history and drift-tolerant scans.

A landed extract is a Parquet folder per run, ``<root>/run_id=<R>/``, so
readers prune to one run by its partition value. Paths are any URI Spark and
Hadoop can open (local, HDFS, object stores); no local file API is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; hidden ones are left out."""
    fs, p = _fs_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(name for name in names if name[0] not in "._")


def newest_files(spark: SparkSession, root: str) -> dict[str, int]:
    """Modification time of the newest Parquet file of each run folder below ``root``."""
    if not path_exists(spark, root):
        return {}
    fs, p = _fs_path(spark, root)
    newest: dict[str, int] = {}
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        folder = file.getPath().getParent().getName()
        if folder.startswith("run_id=") and file.getPath().getName().endswith(".parquet"):
            run = folder.removeprefix("run_id=")
            newest[run] = max(newest.get(run, 0), file.getModificationTime())
    return newest


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file written by :func:`write_text_file`."""
    fs, p = _fs_path(spark, path)
    file = fs.open(p)
    try:
        return bytes(file.readAllBytes()).decode("utf-8")
    finally:
        file.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a run log, a marker) in one piece."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def with_run_id(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "run_id"]
                      + [StructField("run_id", StringType())])


#: Tables are stored like this; texts of SQL take about half the space of Spark's default.
COMPRESSION = "zstd"


def lies_together(df: DataFrame, by: str) -> bool:
    """Whether the rows of each value of ``by`` lie in few tasks, as in a log that grew by it."""
    pieces = df.select(F.spark_partition_id().alias("task"), by).distinct()
    found = pieces.agg(F.count(F.lit(1)).alias("pieces"), F.count_distinct("task").alias("tasks"),
                       F.count_distinct(F.struct(by)).alias("values")).first()
    return found["pieces"] <= 2 * found["values"] + found["tasks"]


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` with one folder per value of ``by``, replacing only the folders it has rows for.

    Each folder gets few files: rows that don't lie together by that column are
    first brought together, and adaptive execution splits those of a very large
    folder over tasks.
    """
    grouped = df if lies_together(df, by) else df.hint("rebalance", F.col(by))
    (grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", COMPRESSION).partitionBy(by).parquet(path))


def land_extract(df: DataFrame, landing_root: str, run_id: str) -> str:
    """Write one run's rows as its landed extract, replacing only that run.

    An empty extract still replaces the run's earlier landing with an empty
    one. Returns the run's folder.
    """
    target = f"{landing_root.rstrip('/')}/run_id={run_id}"
    df.drop("run_id").write.mode("overwrite").option("compression", COMPRESSION).parquet(target)
    return target


def read_landed(spark: SparkSession, landing_root: str, schema: StructType,
                run_id: str | None = None) -> DataFrame:
    """Read landed extracts through ``schema`` plus the run_id partition."""
    df = spark.read.schema(with_run_id(schema)).parquet(landing_root)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df


def scan_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files whose schemas drifted, always through ``schema``:
    absent columns read as null and narrower integers widen, without schema
    inference or merging."""
    return spark.read.schema(schema).parquet(path)


def archive_extracts(spark: SparkSession, landing_root: str, history_root: str,
                     schema: StructType) -> bool:
    """Copy landed runs that are new or changed into history, one partition per run.

    The landing is copied, never moved, so it is replaced only after the copy
    succeeded. Archiving a run again rewrites only that run's partition with
    the same rows. A missing or empty landing is a successful no-op.
    Returns whether anything was archived.
    """
    archived = newest_files(spark, history_root)
    changed = [run for run, time in newest_files(spark, landing_root).items() if time >= archived.get(run, 0)]
    if not changed:
        return False
    landed = read_landed(spark, landing_root, schema).where(F.col("run_id").isin(changed))
    cols = [f.name for f in schema.fields if f.name != "run_id"]
    if len(changed) == 1:
        land_extract(landed.select(*cols), history_root, changed[0])
        return True
    write_partitioned(landed.select(*cols, "run_id"), history_root, "run_id")
    filled = {r[0] for r in landed.select("run_id").distinct().collect()}
    for run in set(changed) - filled:
        # Writing by partition leaves out runs without rows, which may have had some before.
        land_extract(landed.limit(0), history_root, run)
    return True
