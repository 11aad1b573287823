"""Properties of the history, sampling and admission operators on random small inputs."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.draws import draw
from strata.operators.history import END_AT, START_AT, scd2_history
from strata.operators.numbering import number_rows

BASE = dt.datetime(2024, 1, 1)

changes_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]), st.integers(0, 6)),
    min_size=1,
    max_size=14,
)


def brute_history(rows):
    """Versions computed the plain way: per key, sorted by day, one row per day (last wins)."""
    out = []
    for k in sorted({r[0] for r in rows}):
        by_day = {}
        for kk, v, d in rows:
            if kk == k:
                by_day[d] = v
        days = sorted(by_day)
        versions = []
        for d in days:
            if not versions or versions[-1][1] != by_day[d]:
                versions.append([k, by_day[d], d])
        for i, (kk, v, d) in enumerate(versions):
            end = versions[i + 1][2] if i + 1 < len(versions) else None
            out.append((kk, v, BASE + dt.timedelta(days=d), None if end is None else BASE + dt.timedelta(days=end)))
    return sorted(out, key=lambda r: (r[0], r[2]))


def frame(spark, rows):
    # a tiebreak makes "last delivered row of a day wins" explicit, as in the delivered tables
    data = [(k, v, BASE + dt.timedelta(days=d), i) for i, (k, v, d) in enumerate(rows)]
    return spark.createDataFrame(data, "k bigint, v string, seq timestamp, tb int")


def versions(df):
    return sorted(((r.k, r.v, r[START_AT], r[END_AT]) for r in df.collect()), key=lambda r: (r[0], r[2]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(changes_strategy)
def test_history_matches_brute_force(spark, rows):
    h = scd2_history(frame(spark, rows), ["k"], "seq", tiebreak=["tb"])
    assert versions(h) == brute_history(rows)


def test_samples_ignore_partitioning(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("member_id"))

    def keep(d):
        return sorted(r.member_id for r in d.where(draw("bernoulli", F.col("member_id")) < 0.1).collect())

    assert keep(df) == keep(df.repartition(11)) == keep(df.coalesce(1))


def test_smaller_rate_sample_is_subset(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("m"), draw("bernoulli", F.col("id")).alias("u"))
    small = {r.m for r in df.where("u < 0.05").collect()}
    large = {r.m for r in df.where("u < 0.2").collect()}
    assert small <= large


def test_numbering_is_dense_for_every_group(spark):
    df = spark.range(0, 4000).select((F.col("id") % 7).alias("g"), (F.col("id") * 31 % 977).alias("v"), "id")
    n = number_rows(df, ["g"], ["v", "id"], "n")
    stats = n.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("c"), F.countDistinct("n").alias("d"))
    assert all(r.lo == 1 and r.hi == r.c == r.d for r in stats.collect())


def test_promotion_never_exceeds_capacity(spark, sf001):
    from strata.plans import events

    inputs = events.event_inputs(spark, sf001, "2026-12-10")
    entries, waitlist, changes, promoted, cancelled, wl = events.waitlist_day(inputs, "2026-12-10", keep=lambda rows, name: rows, reserve=lambda n: 10**9)
    touched = promoted.select("competition_id").distinct()
    inputs = events.event_inputs(spark, sf001, "2026-12-10")
    caps = events.upcoming(inputs["competitions"], inputs["sport_types"], "2026-12-10")
    counts = entries.where(events.not_cancelled(F.col("status"))).groupBy("competition_id").count()
    over = caps.join(touched, "competition_id").join(counts, "competition_id").where(F.col("count") > F.col("capacity"))
    assert promoted.count() > 0
    assert over.count() == 0
    assert promoted.select("participation_id").distinct().count() == promoted.count()
