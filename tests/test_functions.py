"""Column expressions: cleaning, folding, hashing, ingest time, ages, ids, draws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import age_on, drop_date, ingest_ts
from strata.functions.draws import draw, draw_sql
from strata.functions.keys import membership_id, payment_id, surrogate
from strata.functions.text import clean, clean_strings, fold


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


def test_clean_trims_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("  ",), (None,), ("\t",), ("a  b",)], "s string")
    assert [r.v for r in df.select(clean(F.col("s")).alias("v")).collect()] == ["a", None, None, None, "\t", "a  b"]


def test_clean_strings_is_idempotent_and_keeps_other_types(spark):
    df = spark.createDataFrame([(" x ", 1, " ")], "a string, b int, c string")
    once = clean_strings(df)
    assert once.collect() == clean_strings(once).collect() == [("x", 1, None)]
    assert once.dtypes == df.dtypes


@pytest.mark.parametrize(
    "name,key",
    [("Bjørn-Åge Sæther", "bjornagesaether"), ("Ågot", "agot"), ("O'Neil 2", "oneil2"), (None, None)],
)
def test_fold(spark, name, key):
    assert one(spark, fold(F.col("x")), value=name) == key


def test_fold_is_idempotent_and_case_blind(spark):
    v = one(spark, fold(F.col("x")), value="ÆRLIG Øst")
    assert v == "aerligost"
    assert one(spark, fold(F.col("x")), value=v) == v


def test_surrogate_pinned_values(spark):
    row = spark.createDataFrame([(1, 1, 2)], "a bigint, i int, b bigint").select(
        surrogate(F.col("a")).alias("a"), surrogate(F.col("i")).alias("i"), surrogate(F.col("a"), F.col("b")).alias("ab")
    ).first()
    assert row.a == -7001672635703045582
    assert row.i == -6698625589789238999
    assert row.ab == -8198029865082835910


def test_surrogate_of_null_is_null(spark):
    assert one(spark, surrogate(F.col("x")), "x bigint", None) is None


def test_ingest_time_of_past_drop(spark):
    path = "landing/members/2024-01-01/part-000.parquet"
    got = one(spark, ingest_ts(F.col("x"), "2026-12-20 00:00:00"), value=path)
    assert got == dt.datetime(2024, 1, 1, 11, 0, 47)


def test_ingest_time_without_date_or_current_drop_is_run_time(spark):
    run = "2026-12-20 00:00:00"
    assert one(spark, ingest_ts(F.col("x"), run), value="landing/x/part.parquet") == dt.datetime(2026, 12, 20)
    assert one(spark, ingest_ts(F.col("x"), run), value="landing/x/2026-12-20/p.parquet") == dt.datetime(2026, 12, 20)
    assert one(spark, ingest_ts(F.col("x"), run), value="landing/x/2026-13-40/p.parquet") == dt.datetime(2026, 12, 20)


def test_drop_date_takes_first_full_segment(spark):
    assert one(spark, drop_date(F.col("x")), value="landing/a/2026-10-10/clubs/p-2026-10-11.parquet") == dt.date(2026, 10, 10)


def test_age_floor_of_days(spark):
    df = spark.createDataFrame([(dt.date(2001, 3, 1), dt.date(2002, 3, 1))], "b date, d date")
    assert df.select(age_on(F.col("d"), F.col("b")).alias("a")).first().a == 0


def test_composite_ids(spark):
    df = spark.createDataFrame([(7, dt.date(2024, 1, 5))], "m bigint, d date")
    mid = df.select(membership_id(F.col("m"), F.col("d")).alias("x")).first().x
    assert mid == 720240105
    pid = df.select(payment_id(membership_id(F.col("m"), F.col("d")), F.lit(2)).alias("x")).first().x
    assert pid == 7202401052


def test_draw_matches_its_sql_form(spark):
    import duckdb

    ids = list(range(0, 50)) + [2**40 + 3]
    got = {r.k: r.u for r in spark.createDataFrame([(i,) for i in ids], "k bigint").select("k", draw("p", F.col("k")).alias("u")).collect()}
    con = duckdb.connect()
    want = dict(con.execute(f"SELECT k, {draw_sql('p', 'k')} FROM (SELECT UNNEST(?) AS k)", [ids]).fetchall())
    assert all(abs(got[k] - want[k]) < 1e-15 for k in ids)
    assert all(0 < u < 1 for u in got.values())


def test_draw_ignores_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"))
    a = {r.k: r.u for r in df.select("k", draw("x", F.col("k")).alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(7).select("k", draw("x", F.col("k")).alias("u")).collect()}
    assert a == b
