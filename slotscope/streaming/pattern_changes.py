"""Query patterns kept up to date as extraction runs land.

Runs are taken up in batches of any size. A batch reads the log rows of its own
runs; of earlier ones it reads a narrow table of job versions, without texts. A
job that comes back takes its older version out of that one's pattern, so every
figure is a running sum over runs of what was added and taken away.

Each batch writes its job versions, new pattern texts and changes to folders of
its own, and then a marker. A batch that was stopped has no marker and is done
again from the start; one with a marker is never repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotscope.functions.common import failed, norm_user
from slotscope.functions.sqltext import pattern_id, sql_pattern
from slotscope.operators.patterns import PATTERN_COLUMNS
from slotscope.operators.unify import newest_per_key
from slotscope.session import saved
from slotscope.sources.landing import names_in, path_exists, write_text_file

SUMS = ["n_runs", "n_failed", "total_bytes", "total_slot_ms"]
FIGURES = ["n_runs", "n_failed", "n_users", "total_bytes", "total_slot_ms", "first_seen", "last_seen"]
#: Columns of the tables before the first run is taken up.
SCHEMAS = {"texts": "pattern_id string, pattern string",
           "changes": "extract_run_id string, pattern_id string, n_runs bigint, n_failed bigint, n_users bigint, "
                      "total_bytes bigint, total_slot_ms bigint, first_seen timestamp, last_seen timestamp"}


def job_versions(jobs: DataFrame) -> DataFrame:
    """What each raw row says about its job, copies included; ``pattern`` is null if the job has no part in any.

    The pattern's id goes as bytes, half as long as its text, until :func:`with_text_ids` writes it out.
    """
    text = sql_pattern("query")
    return jobs.select(
        "job_id", "extract_run_id", F.when((F.col("job_type") == "QUERY") & (text != ""), text).alias("pattern"),
        norm_user().alias("user"), "creation_time", F.lit(1).cast("bigint").alias("n_runs"),
        failed().cast("bigint").alias("n_failed"), F.coalesce("total_bytes_processed", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce("total_slot_ms", F.lit(0)).cast("bigint").alias("total_slot_ms")
    ).withColumn("pattern_id", F.unhex(pattern_id("pattern")))


def with_text_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pattern_id", F.lower(F.hex("pattern_id")))


def in_succession(versions: DataFrame) -> DataFrame:
    """Each version with the run that brings the job's next one, whether it has the ``same`` pattern and time
    as the one before, and the run ``until`` which these hold."""
    by_job = Window.partitionBy("job_id")
    what = F.struct("pattern_id", "creation_time")
    upwards = by_job.orderBy("extract_run_id")
    later = by_job.orderBy(F.desc("extract_run_id")).rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumns({
        "next_run": F.lead("extract_run_id").over(upwards), "same": F.lag(what).over(upwards).eqNullSafe(what),
    }).withColumn("until", F.last(F.when(~F.col("same"), F.col("extract_run_id")), ignorenulls=True).over(later)).drop("job_id")


def additions_and_removals(versions: DataFrame) -> DataFrame:
    """Each version added to its pattern in its own run, and taken out in the run that brings the next one."""
    def event(run: str, sign: int) -> Column:
        return F.struct(F.col(run).alias("extract_run_id"), *[(F.col(c) * sign).alias(c) for c in SUMS])

    return versions.where("pattern_id is not null").select(
        "pattern_id", "user", F.inline(F.array(event("extract_run_id", 1), event("next_run", -1)))).where("extract_run_id is not null")


def times_in_force(versions: DataFrame) -> DataFrame:
    """(pattern_id, since, until, first_seen, last_seen): earliest and latest creation times by the runs between
    which they count. ``until`` is null for those that still do, which are nearly all."""
    return (versions.where("not same and pattern_id is not null")
            .groupBy("pattern_id", F.col("extract_run_id").alias("since"), "until")
            .agg(F.min("creation_time").alias("first_seen"), F.max("creation_time").alias("last_seen")))


def figures_by_run(versions: DataFrame) -> DataFrame:
    """Each pattern's figures after every run that touches it."""
    versions = saved(in_succession(versions))
    by_user = additions_and_removals(versions).groupBy("pattern_id", "user", "extract_run_id").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    jobs = F.sum("n_runs").over(Window.partitionBy("pattern_id", "user").orderBy("extract_run_id"))
    # A user joins a pattern with the first job in it and leaves with the last.
    users = F.when(F.col("user").isNull(), 0).otherwise((jobs > 0).cast("int") - (jobs - F.col("n_runs") > 0).cast("int"))
    steps = by_user.withColumn("n_users", users).groupBy("pattern_id", "extract_run_id").agg(
        *[F.sum(c).alias(c) for c in [*SUMS, "n_users"]])
    times = saved(times_in_force(versions))
    lasting = times.where("until is null").select("pattern_id", F.col("since").alias("extract_run_id"), "first_seen", "last_seen")
    so_far = Window.partitionBy("pattern_id").orderBy("extract_run_id")
    totals = saved(steps.join(lasting, ["pattern_id", "extract_run_id"], "left").select(
        "pattern_id", "extract_run_id", *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in [*SUMS, "n_users"]],
        F.min("first_seen").over(so_far).alias("first_seen"), F.max("last_seen").over(so_far).alias("last_seen")))
    passing = times.where("until is not null").select(
        F.col("pattern_id").alias("_pattern"), "since", "until", F.col("first_seen").alias("_first"), F.col("last_seen").alias("_last"))
    inside = (F.col("pattern_id") == F.col("_pattern")) & (F.col("extract_run_id") >= F.col("since")) \
        & (F.col("extract_run_id") < F.col("until"))
    passed = totals.select("pattern_id", "extract_run_id").join(passing, inside).groupBy("pattern_id", "extract_run_id").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return totals.join(passed, ["pattern_id", "extract_run_id"], "left").withColumns({
        "first_seen": F.least("first_seen", "_first"), "last_seen": F.greatest("last_seen", "_last")}).drop("_first", "_last")


class PatternHistory:
    """The pattern table below ``root`` and what each extraction run changed in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, batches: list[str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.parquet(*[f"{self.root}/{name}/{batch}" for batch in batches])

    def take_up(self, jobs: DataFrame, runs_at_once: int = 64, stop_after: int | None = None) -> list[str]:
        """Take up the runs of ``jobs`` that are newer than those done, and return all batches done so far.

        ``jobs`` need not hold older runs any more. A batch is named by its newest run. ``stop_after`` limits the number of new
        batches. The list of runs has a few entries per day.
        """
        done = names_in(self.spark, f"{self.root}/done") if path_exists(self.spark, f"{self.root}/done") else []
        landed = jobs.where(F.col("extract_run_id") > (done[-1] if done else ""))
        waiting = [r[0] for r in landed.select("extract_run_id").distinct().orderBy("extract_run_id").collect()]
        for at in range(0, len(waiting), runs_at_once)[:stop_after]:
            batch = waiting[at:at + runs_at_once]
            self._add(jobs.where(F.col("extract_run_id").between(batch[0], batch[-1])), batch[-1], done)
            done.append(batch[-1])
        return done

    def _add(self, jobs: DataFrame, batch: str, done: list[str]) -> None:
        read = saved(job_versions(jobs))
        # Texts stay behind when the versions of a job are brought together.
        new = saved(read.drop("pattern").dropDuplicates(["job_id", "extract_run_id"]))
        texts = read.where("pattern is not null").groupBy("pattern_id").agg(F.any_value("pattern").alias("pattern"))
        texts = with_text_ids(texts)
        versions, before = new, done[-1] if done else ""
        if done:
            texts = texts.join(self._read("texts", done), "pattern_id", "left_anti")
            earlier = self._read("versions", done).withColumn("pattern_id", F.unhex("pattern_id"))
            old = saved(newest_per_key(earlier, ["job_id"], "extract_run_id"))
            touched = new.select("pattern_id").unionByName(
                old.join(new.select("job_id").distinct(), "job_id", "left_semi").select("pattern_id")).distinct()
            # Older versions count together, as the state before this batch.
            versions = new.unionByName(old.join(touched, "pattern_id", "left_semi").withColumn("extract_run_id", F.lit(before)))
        figures = F.struct(*FIGURES)
        previous = F.lag(figures).over(Window.partitionBy("pattern_id").orderBy("extract_run_id"))
        changes = figures_by_run(versions).withColumn("same", figures.eqNullSafe(previous)) \
            .where((F.col("extract_run_id") > before) & ~F.col("same"))
        for name, rows in {"versions": with_text_ids(new), "texts": texts,
                           "changes": with_text_ids(changes).select("extract_run_id", "pattern_id", *FIGURES)}.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/{batch}")
        write_text_file(self.spark, f"{self.root}/done/{batch}", batch + "\n")

    def changes(self, batches: list[str]) -> DataFrame:
        """One row per run and pattern whose figures it changed, with the figures after it."""
        return self._read("changes", batches)

    def patterns(self, batches: list[str]) -> DataFrame:
        """The pattern table after the newest of the batches."""
        newest = newest_per_key(self.changes(batches), ["pattern_id"], "extract_run_id").where("n_runs > 0")
        return newest.join(self._read("texts", batches), "pattern_id").select(*PATTERN_COLUMNS)
