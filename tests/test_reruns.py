"""Reruns of the same day are no-ops: same changes, same exported rows, same state, same ids."""

from __future__ import annotations

from datetime import date

import pytest

from strata.plans import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job,table,kw",
    [
        (jobs.memberships_daily, "memberships", {"as_of": "2026-12-19"}),
        (jobs.payments_daily, "membership_payments", {"as_of": "2026-12-19"}),
        (jobs.results_daily, "results", {"as_of": "2026-12-14"}),
    ],
    ids=["memberships", "payments", "results"],
)
def test_daily_job_rerun_is_a_noop(spark, sf001, tmp_path, job, table, kw):
    run = str(tmp_path / "run")
    day = kw["as_of"]
    first = rows(job(spark, sf001, run_dir=run, **kw))
    landing = rows(spark.read.parquet(f"{run}/landing/{table}/{day}"))
    state = rows(spark.read.parquet(f"{run}/state/{table}/{day}"))
    second = rows(job(spark, sf001, run_dir=run, **kw))
    assert first == second
    assert rows(spark.read.parquet(f"{run}/landing/{table}/{day}")) == landing
    assert rows(spark.read.parquet(f"{run}/state/{table}/{day}")) == state


def test_two_days_of_promotions_share_no_id(spark, sf001, tmp_path):
    ids = []
    for day in ("2026-12-10", "2026-12-11"):
        rows = jobs.waitlist_daily(spark, sf001, as_of=day, run_dir=str(tmp_path / day), ledger_dir=str(tmp_path / "ledger")).collect()
        ids += [r["id"] for r in rows if r["entity"] == "participation" and r["status"] == "registered"]
    assert ids and len(ids) == len(set(ids))


def test_ranges_meet(spark, sf001):
    from strata.plans.profiles import cumulative_weights

    rows = cumulative_weights(spark, sf001).orderBy("sport_type_id").collect()
    assert rows[0]["range_start"] == 0
    assert all(a["range_end"] == b["range_start"] for a, b in zip(rows, rows[1:]))


def test_allocated_ids_repeat_on_rerun(spark, sf001, tmp_path):
    run = str(tmp_path / "alloc")
    a = rows(jobs.allocate_member_ids(spark, sf001, run_dir=run))
    b = rows(jobs.allocate_member_ids(spark, sf001, run_dir=run))
    assert a == b
    ids = [r[1] for r in a]
    assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_affiliation_day_is_its_two_parts(spark, sf001):
    day = {tuple(r) for r in jobs.affiliations_daily(spark, sf001).collect()}
    opened = {(*r, "new_member") for r in jobs.open_affiliations(spark, sf001).collect()}
    moved = {(*r[:-1], f"transfer_{r[-1]}") for r in jobs.apply_transfers(spark, sf001).collect()}
    assert opened and moved
    assert day == opened | moved


def test_current_view_is_written_and_replaced(spark, sf001, tmp_path):
    from strata.plans import silver

    first = silver.members_current(spark, sf001, str(tmp_path)).count()
    silver.members_current(spark, sf001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "members")).count() == first > 0
