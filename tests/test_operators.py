"""Operators and business rules on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.changes import DuplicateKeyError, diff_rows, insert_missing, patch_rows, update_where, upsert
from strata.operators.latest import latest_per_key
from strata.operators.numbering import number_rows
from strata.operators.quality import ExpectationFailed, expect_or_fail, not_null_rules, violation_counts
from strata.operators.schema import MissingColumnsError, conform_schema
from strata.plans import events
from strata.plans.entities import ADDRESSES
from strata.plans.rules import age_tier, outdoor_factor, season_factor, weather_label


def test_number_rows_matches_row_number_with_a_hot_group(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 101).alias("v"),
        F.col("id"),
    ).union(spark.createDataFrame([(None, 1, 10**6)], "g bigint, v bigint, id bigint"))
    got = number_rows(df, ["g"], [F.col("v").asc_nulls_last(), "id"], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_per_key_null_ranks_lowest_and_copies_collapse(spark):
    df = spark.createDataFrame(
        [(1, None, 1, "a"), (1, dt.datetime(2024, 1, 1), 0, "b"), (1, dt.datetime(2024, 1, 1), 0, "b"), (2, None, 5, "c")],
        "k int, u timestamp, r int, v string",
    )
    got = sorted((r.k, r.v) for r in latest_per_key(df, ["k"], ["u", "r"]).collect())
    assert got == [(1, "b"), (2, "c")]


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, None), (3, "c")]


def test_upsert_null_key_never_matches(spark):
    target = spark.createDataFrame([(None, "a")], "k int, v string")
    source = spark.createDataFrame([(None, "b")], "k int, v string")
    assert upsert(target, source, ["k"]).count() == 2


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string"), ["k"])


def test_update_where_returns_state_and_changes(spark):
    df = spark.createDataFrame([(1, "active"), (2, "expired"), (3, None)], "k int, s string")
    state, changed = update_where(df, F.col("s") == "active", {"s": F.lit("expired")})
    assert sorted(state.collect()) == [(1, "expired"), (2, "expired"), (3, None)]
    assert changed.collect() == [(1, "expired")]


def test_patch_rows_skips_no_ops(spark):
    target = spark.createDataFrame([(1, "x", None), (2, "y", "z")], "k int, a string, b string")
    patches = spark.createDataFrame([(1, None), (2, "z"), (9, "q")], "k int, b string")
    assert patch_rows(target, patches, ["k"], ["b"]).collect() == []
    patches = spark.createDataFrame([(1, "n")], "k int, b string")
    assert patch_rows(target, patches, ["k"], ["b"]).collect() == [(1, "x", "n")]


def test_diff_rows_classifies(spark):
    state = spark.createDataFrame([(1, "a", None), (2, "b", "c")], "k int, x string, y string")
    patches = spark.createDataFrame([(1, "a", None), (2, "b", "d"), (3, "n", None)], "k int, x string, y string")
    got = sorted((r.k, r.kind) for r in diff_rows(state, patches, ["k"], "kind").collect())
    assert got == [(2, "update"), (3, "insert")]


def test_insert_missing_adds_only_unseen(spark):
    dim = spark.createDataFrame([("ST-1", 1)], "s string, c int")
    cand = spark.createDataFrame([("ST-1", 9), ("ST-2", 2), ("ST-2", 2)], "s string, c int")
    new_dim, inserted = insert_missing(dim, cand, ["s"])
    assert inserted.collect() == [("ST-2", 2)]
    assert new_dim.count() == 2


def test_soft_counts_keep_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "k int")
    rows = violation_counts(df, not_null_rules(["k"]), {"table_name": "t"}).collect()
    assert [(r.table_name, r.rule, r.rows, r.violations) for r in rows] == [("t", "k not null", 3, 1)]


def test_hard_check_sees_rows_a_later_filter_would_drop(spark):
    df = spark.createDataFrame([(1, "x"), (None, "drop-me"), (2, "y")], "k int, tag string")
    with pytest.raises(ExpectationFailed) as err:
        expect_or_fail(df, not_null_rules(["k"]))
        df.where(F.col("tag") != "drop-me").count()
    assert "k not null" in str(err.value)


def test_hard_check_null_predicate_is_a_violation(spark):
    df = spark.createDataFrame([(None,)], "k int")
    with pytest.raises(ExpectationFailed):
        expect_or_fail(df, {"k positive": F.col("k") > 0})


def test_conform_schema_renames_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "Storgata 1", "extra")], "address_id string, street string, junk string")
    out = conform_schema(df, ADDRESSES.source_schema, alternatives={"street_address": ("street",)})
    assert out.columns == ADDRESSES.source_columns
    r = out.first()
    assert (r.address_id, r.street_address, r.country) == (7, "Storgata 1", None)


def test_conform_schema_names_missing_required(spark):
    df = spark.createDataFrame([("x",)], "street string")
    with pytest.raises(MissingColumnsError, match="address_id"):
        conform_schema(df, ADDRESSES.source_schema, required=["address_id"])


def test_rank_timed_results(spark):
    rows = spark.createDataFrame([(1, 1, None, 700), (2, 1, None, 650), (3, 1, None, None), (4, 1, None, 650)],
                                 "result_id bigint, competition_id bigint, score int, time_seconds int")
    ranked = events.rank_within(rows.withColumn("timed", F.lit(True)))
    assert sorted((r.result_id, r.position) for r in ranked.collect()) == [(1, 3), (2, 1), (3, 4), (4, 2)]


def test_rank_scored_results_descending(spark):
    rows = spark.createDataFrame([(1, 1, 5, None), (2, 1, 9, None), (3, 1, None, None)],
                                 "result_id bigint, competition_id bigint, score int, time_seconds int")
    ranked = events.rank_within(rows.withColumn("timed", F.lit(False)))
    assert sorted((r.result_id, r.position) for r in ranked.collect()) == [(1, 2), (2, 1), (3, 3)]


def test_weather_labels(spark):
    df = spark.createDataFrame([(0.0, 0.0), (25.0, 1.0), (20.0, 0.0), (20.1, 0.0), (None, 0.0)], "p double, s double")
    assert [r.v for r in df.select(weather_label(F.col("p"), F.col("s")).alias("v")).collect()] == ["clear", "snow", "rain", "heavy_rain", None]


def test_seasonal_weight_outdoor_summer(spark):
    df = spark.createDataFrame([(1,), (7,)], "m int")
    w = df.select((F.lit(3.2) * season_factor(F.lit("summer"), F.col("m")) * outdoor_factor(F.lit(True), F.lit("summer"), F.col("m"))).alias("w"))
    assert [round(r.w, 9) for r in w.collect()] == [1.664, 9.6]


def test_age_tiers(spark):
    df = spark.createDataFrame([(18,), (19,), (66,), (67,), (None,)], "a int")
    assert [r.t for r in df.select(age_tier(F.col("a")).alias("t")).collect()] == ["youth", "adult", "adult", "senior", "adult"]


def test_free_places_and_promotion(spark):
    ev = spark.createDataFrame([(1, 3)], "competition_id bigint, capacity bigint")
    entries = spark.createDataFrame([(10, 1, "registered"), (11, 1, "dns"), (12, 1, "cancelled")], "participation_id bigint, competition_id bigint, status string")
    wl = spark.createDataFrame([(20, 1, "waiting", dt.datetime(2024, 1, 1, 9)), (21, 1, "waiting", dt.datetime(2024, 1, 1, 8))],
                               "waitlist_id bigint, competition_id bigint, status string, added_at timestamp")
    free = events.free_places(ev, entries, wl)
    assert [(r.free_places, r.waiting) for r in free.collect()] == [(1, 2)]
    assert [r.waitlist_id for r in events.waiting_to_promote(wl, free).collect()] == [21]
