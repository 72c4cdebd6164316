"""SQL-text normalisation: hand-written cases and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotscope.functions.sqltext import filter_identifiers, sql_pattern

CASES = [
    ("SELECT 'it''s -- x' FROM t1", "select ? from t1"),
    ("select a -- don't\nfrom t", "select a from t"),
    ("select /* a\nb */ 1.50", "select ?"),
    ("select x from t where y in ('a', 'b','c')", "select x from t where y in (?)"),
    ("select x from a, b where z>=-3", "select x from a, b where z>=-?"),
    ("select 'open", "select 'open"),
    ("", ""),
    (None, None),
    ("select a/*x*/from t", "select a from t"),
    ("SELECT  Col_1\tFROM  T2  WHERE  id = 42", "select col_1 from t2 where id = ?"),
    ("select 'a\\' from t", "select ? from t"),
    ("select x from t where d = '2026-10-20') -- trailing", "select x from t where d = ?)"),
    ("select f(1, 2) from t", "select f(?) from t"),
    ("select 'naïve café', x1 from t", "select ?, x1 from t"),
    ("select é1 from t", "select é? from t"),
    ("select a\x0bb from t", "select a\x0bb from t"),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_pattern_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "q string")
    assert df.select(sql_pattern("q")).first()[0] == expected


def test_filter_identifiers(spark):
    df = spark.createDataFrame([
        ("select a from t where a.store_id in (?) and x = ? and y not like ? and z between ? and ? "
         "and w is null and v=?",)], "p string")
    got = set(df.select(filter_identifiers("p")).first()[0])
    assert got == {"store_id", "x", "y", "z", "v"}


literal = st.text(alphabet=st.characters(blacklist_characters="'\x00", blacklist_categories=("Cs",)),
                  max_size=12)


@settings(max_examples=25, deadline=None)
@given(a=literal, b=literal, n1=st.integers(0, 10 ** 9), n2=st.integers(0, 10 ** 9),
       upper=st.booleans(), spaces=st.integers(1, 3))
def test_literals_case_and_spacing_keep_pattern(spark, a, b, n1, n2, upper, spaces):
    sep = " " * spaces
    kw = "SELECT" if upper else "select"
    q1 = f"{kw} c FROM t WHERE s = '{a}' AND n = {n1} -- note"
    q2 = f"select{sep}c from t where s = '{b}'{sep}and n = {n2}"
    df = spark.createDataFrame([(q1, q2)], "q1 string, q2 string")
    r = df.select(sql_pattern("q1"), sql_pattern("q2")).first()
    assert r[0] == r[1] == "select c from t where s = ? and n = ?"


def test_pattern_plan_has_no_python(spark):
    df = spark.createDataFrame([("select 1",)], "q string").select(sql_pattern(F.col("q")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_long_literal_with_doubled_quotes(spark):
    rows = spark.createDataFrame([("SELECT '" + "''" * 20_000 + "' AS x",)], "query string")
    assert rows.select(sql_pattern("query")).first()[0] == "select ? as x"
