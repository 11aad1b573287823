"""Type 2 history, as-of reconstruction, point-in-time lookup and incremental rebuilds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import END_AT, START_AT, point_in_time_lookup, scd2_history, valid_at
from strata.plans import silver


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def changes(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string, seq timestamp")


def versions(df):
    return sorted(((r.k, r.v, r[START_AT], r[END_AT]) for r in df.collect()), key=lambda v: (v[0], v[2]))


def test_a_a_b(spark):
    h = scd2_history(changes(spark, [(1, "A", t(1)), (1, "A", t(3)), (1, "B", t(4))]), ["k"], "seq")
    assert versions(h) == [(1, "A", t(1), t(4)), (1, "B", t(4), None)]
    assert {r.v: r.seq for r in h.collect()} == {"A": t(3), "B": t(4)}


def test_null_equals_null(spark):
    h = scd2_history(changes(spark, [(1, None, t(1)), (1, None, t(2)), (1, "X", t(3))]), ["k"], "seq")
    assert versions(h) == [(1, None, t(1), t(3)), (1, "X", t(3), None)]


def test_equal_sequence_keeps_greatest_tiebreak(spark):
    df = spark.createDataFrame([(1, "A", t(1), 1), (1, "B", t(1), 2)], "k bigint, v string, seq timestamp, tb int")
    h = scd2_history(df, ["k"], "seq", tiebreak=["tb"])
    assert versions(h) == [(1, "B", t(1), None)]
    assert "tb" not in h.columns


def test_members_history_laws(spark, sf001):
    h = silver.members_history(spark, sf001)
    w = Window.partitionBy("MEM_Rk").orderBy(START_AT)
    checked = h.withColumn("_next", F.lead(START_AT).over(w))
    assert checked.where(~F.col(END_AT).eqNullSafe(F.col("_next"))).count() == 0
    assert h.where(F.col(END_AT).isNull()).groupBy("MEM_Rk").count().where("count <> 1").count() == 0
    assert h.select("MEM_Rk").distinct().count() == h.where(F.col(END_AT).isNull()).count()
    assert h.where(F.col(START_AT) >= F.col(END_AT)).count() == 0


def test_point_in_time(spark):
    hist = spark.createDataFrame([(1, "A", t(1), t(4)), (1, "B", t(4), None)], f"k bigint, v string, {START_AT} timestamp, {END_AT} timestamp")
    left = spark.createDataFrame([(i, 1, t(d)) for i, d in enumerate([1, 1, 3, 4, 9])] + [(9, 1, dt.datetime(2023, 12, 31))], "id int, k bigint, at timestamp")
    out = point_in_time_lookup(left, hist, left_key="k", right_key="k", event_time="at", columns=[("v", "v")])
    assert sorted((r.id, r.v) for r in out.collect()) == [(0, "A"), (1, "A"), (2, "A"), (3, "B"), (4, "B"), (9, None)]


def test_valid_at_after_last_drop_equals_current(spark, sf001):
    h = silver.members_history(spark, sf001)
    cur = silver.members_current(spark, sf001).select("member_id", "last_name", "email").collect()
    at = valid_at(h, "2027-01-01 00:00:00").select(F.col("MEM_Member_Id").alias("member_id"), F.col("MEM_LastName_Name").alias("last_name"), F.col("MEM_Email_Desc").alias("email")).collect()
    assert sorted(cur) == sorted(at)
