"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from strata.plans import events, profiles, silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def current_members(spark, source_dir):
    """The current view before it is written."""
    return silver.gold_view(silver.members_history(spark, source_dir), "members")


QUERIES = [
    silver.members_history, current_members, silver.entries_with_member_version, silver.payments_latest,
    events.rank_results, events.capacity_split, events.status_counts, events.free_capacity, events.lookback_pending,
    events.sample_exact,
    profiles.area_profile, profiles.group_index,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_state_scans_only_needed_columns(spark, sf001):
    df = events.lookback_pending(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "participation.parquet" in line]
    assert scans
    assert all("registered_at" not in s and "bib_number" not in s and "club_id" not in s for s in scans)


def test_history_uses_two_shuffles(spark, sf001):
    silver.members_history(spark, sf001).collect()
    text = plan_text(silver.members_history(spark, sf001))
    assert text.count("Exchange hashpartitioning") <= 2



def test_numbering_spreads_a_hot_group_over_tasks(spark):
    """A group holding a third of the rows is numbered by several tasks, not one."""
    from pyspark.sql import functions as F

    from strata.operators.numbering import number_rows

    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("g"), F.col("id")
    )
    out = number_rows(df, ["g"], ["id"], "n", partitions=8)
    per_task = out.where("g = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) >= 3
    assert max(r["count"] for r in per_task) < 10000 * 0.6
