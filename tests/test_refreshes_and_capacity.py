"""Refresh chains, reservation load, definition changes and views, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotscope import schemas
from slotscope.operators import capacity, definitions, idleness, patterns, refreshes, schedules, views

DAY = dt.datetime(2026, 10, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def table(name):
    return name and {"project_id": "p", "dataset_id": "_anon" if name.startswith("_") else "d", "table_id": name}


def jobs(spark, *rows):
    """Unified jobs from (job_id, start hour, end hour, tables read, table written) and other columns; made up."""
    full = []
    for job_id, start, end, reads, writes, *more in rows:
        row = dict.fromkeys(schemas.UNIFIED_JOBS.names) | {
            "job_id": job_id, "state": "DONE", "job_type": "QUERY", "creation_time": at(start), "start_time": at(start),
            "end_time": at(end), "referenced_tables": [table(t) for t in reads], "destination_table": table(writes)}
        full.append(row | (more[0] if more else {}))
    return spark.createDataFrame(full, schemas.UNIFIED_JOBS)


def test_critical_path_follows_the_last_write_before_the_start(spark):
    log = jobs(spark, ("a1", 1, 2, [], "a"), ("a2", 2.5, 3, ["a"], "a"), ("b", 3, 5, ["a"], "b"),
               ("c", 6, 7, ["b", "a"], "c"), ("part", 6.1, 6.2, ["b"], "c", {"parent_job_id": "c"}),
               ("next_day", 25, 26, ["c"], "e"), ("failed", 0.1, 0.2, [], "a", {"error_result": {"reason": "x"}}))
    found = {r["job_id"]: (r["n_steps"], r["first_job_id"], r["run_us"] / 3.6e9, r["wait_us"] / 3.6e9)
             for r in refreshes.refresh_critical_path(log).collect()}
    # b starts at the moment a2 ends, which is too late for a2.
    assert found == {"a1": (1, "a1", 1, 0), "a2": (1, "a2", 0.5, 0), "b": (2, "a1", 3, 1), "c": (3, "a1", 4, 2),
                     "next_day": (1, "next_day", 1, 0)}


def test_long_chains_and_cycles_reach_their_readers(spark):
    chain = [(f"w{i}", i, i + 0.5, [f"t{i}"], f"t{i + 1}") for i in range(12)]
    log = jobs(spark, *chain, ("x", 1, 2, ["y"], "x"), ("y", 1, 2, ["x"], "y", {"total_slot_ms": 5}),
               ("y_part", 1, 2, ["x"], "y", {"total_slot_ms": 4, "parent_job_id": "y"}),
               ("reader", 30, 31, ["t12"], "_result"), ("unread", 30, 31, [], "z"))
    found = {r["table_name"]: (r["hops_to_reader"], r["n_refreshes"], r["total_slot_ms"])
             for r in refreshes.refreshes_without_readers(log).collect()}
    assert found == {f"t{i}": (12 - i, 1, 0) for i in range(1, 13)} | {
        "x": (None, 1, 0), "y": (None, 1, 5), "z": (None, 1, 0)}


def test_idle_minutes_count_towards_reservation_load(spark):
    minute = 1 / 60
    log = jobs(spark, ("steady", 0, 8 * minute, [], None, {"total_slot_ms": 960_000, "reservation_id": "r"}),
               ("short", 9.5 * minute, 9.5 * minute, [], None, {"total_slot_ms": 30_000, "reservation_id": "r"}),
               ("half", 0.5 * minute, 1.5 * minute, [], None, {"total_slot_ms": 60_000}),
               ("child", 0, minute, [], None, {"total_slot_ms": 60_000, "parent_job_id": "half"}))
    found = {r["reservation_id"]: tuple(r)[1:] for r in capacity.reservation_sizing(log).collect()}
    # r: eight minutes of 2 slots, an idle one, and one of 0.5. On demand: half a slot in each of two minutes.
    assert found == {"r": (10, 1.65, 2.0, 2.0, 2.0, 2.0), None: (10, 0.1, 0.0, 0.5, 0.5, 0.5)}


def test_jobs_without_parent_spread_over_tasks(spark):
    log = jobs(spark, *[(f"j{i}", 0, 1, [], None) for i in range(200)], ("part", 0, 1, [], None, {"parent_job_id": "j0"}))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = refreshes.without_parts(log).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(n for _, n in tasks) == 200
    assert max(n for _, n in tasks) < 100


def test_queries_count_on_their_side_of_a_change(spark):
    def snapshot(run, day, ddl, column):
        return ("r" + run, at(24 * day), "p", "d", "t", "BASE TABLE", None, 1, 1, column, None, ddl)

    snapshots = spark.createDataFrame([snapshot("1", 10, "v1", None), snapshot("2", 17, "v1", "day"), snapshot("2", 17, "v1", "day"),
                                       snapshot("3", 24, "v1", "day"), snapshot("4", 31, "v2", "day")], schemas.TABLE_SNAPSHOTS)
    log = jobs(spark, ("a", 24 * 3, 80, ["t", "t"], None, {"total_bytes_processed": 100}), ("early", 24 * 2.9, 80, ["t"], None),
               ("b", 24 * 17, 500, ["t"], None, {"total_bytes_processed": 10}), ("at_old", 24 * 10, 300, ["t"], None),
               ("c", 24 * 18, 500, ["t"], None, {"error_result": {"reason": "x"}}))
    found = {r["snapshot_run_id"]: tuple(r)[6:] for r in definitions.definition_change_effect(log, snapshots).collect()}
    assert found == {"r2": (True, 1, 2, 0, 1, 100.0, 10.0), "r4": (False, 2, 0, 1, 0, 10.0, None)}


def test_views_answer_patterns_and_count_them_once(spark):
    # Made-up queries on a table t of day, city, shop and price.
    texts = {"city": "SELECT t.city AS c, sum(t.price) FROM d.t WHERE day > 5 GROUP BY t.city",
             "day": "select day, avg(price), count(distinct shop) from d.t group by day",
             "total": "select count(*) from d.t where city = 'x'",
             "nested": "select city, sum(abs(price)) from d.t group by city",
             "window": "select city, sum(price) over (partition by day) from d.t",
             "literal": "select city, sum(price * 2) from d.t group by city"}
    log = jobs(spark, *[(name, 1, 2, ["t"], None, {
        "query": text, "statement_type": "SELECT", "total_bytes_processed": 2 ** i, "total_slot_ms": 1})
        for i, (name, text) in enumerate(texts.items())])
    raw = log.select(*schemas.QUERY_JOBS.names)
    columns = spark.createDataFrame([("r", "p", "d", "t", c, i, "STRING", "YES", "NO", None)
                                     for i, c in enumerate(["day", "city", "shop", "price"], 1)], schemas.COLUMN_SNAPSHOTS)
    jobs_by_pattern = patterns.patterned_jobs(raw)
    names = {r["pattern_id"]: r["job_id"] for r in jobs_by_pattern.collect()}
    found = {r["place"]: (r["dimensions"], r["measures"], {names[p] for p in r["pattern_ids"]}, r["saved_bytes"])
             for r in views.materialized_view_candidates(jobs_by_pattern, columns).collect()}
    assert found == {1: (["city", "day"], ["count(*)", "sum(price)"], {"city", "total"}, 5),
                     2: (["day", "shop"], ["count(price)", "sum(price)"], {"day"}, 2)}


def test_open_idle_spells_count_while_they_were_seen(spark):
    # a is read on days 0, 2 and 2.5, b on day 1; the log ends on day 4.
    log = jobs(spark, ("a1", 0, 1, ["a", "a"], None), ("a2", 48, 49, ["a"], None), ("a3", 60, 61, ["a"], None),
               ("b1", 24, 25, ["b"], None), ("end", 96, 97, [], None, {"job_type": "LOAD"}))
    found = [tuple(r) for r in idleness.idle_table_return_rate(log).orderBy("idle_days").collect()]
    # Lengths: 2 and 0 with a return; 1 and 3 still open.
    assert [r[:3] for r in found] == [(0, 4, 1), (1, 3, 0), (2, 2, 1), (3, 1, 0)]
    assert [round(r[3], 9) for r in found] == [0.625, 0.5, 0.5, 0]
    assert idleness.idle_table_return_rate(log.limit(0)).count() == 0


def test_refreshes_that_nobody_read_before_the_next(spark):
    cost = {"total_bytes_processed": 10, "total_slot_ms": 3}
    log = jobs(spark, ("w1", 0, 1, [], "t", cost), ("w2", 1, 2, [], "t", cost), ("w3", 2, 3, [], "t", cost),
               ("part", 1, 1.5, [], "t", {"parent_job_id": "w2"}), ("w4", 30, 31, [], "t", cost), ("lone", 0, 1, [], "z"),
               # r1 starts the moment w1 ends; r2 and r3 look back past midnight.
               ("r1", 1, 2, ["t"], "_result"), ("r2", 25, 26, ["t", "t"], None), ("r3", 26, 27, ["t"], None),
               ("early", 0.5, 1, ["t"], None), ("failed", 2.5, 3, ["t"], None, {"error_result": {"reason": "x"}}))
    found = {r["table_name"]: tuple(r)[3:] for r in schedules.refresh_schedule_fit(log).collect()}
    assert found == {"t": (4, 1, 10, 3, 3, 22 * 3600.0), "z": (1, 0, 0, 0, 0, None)}
