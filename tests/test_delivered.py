"""Delivered tables laid out by day: the same states, from fewer files."""

from __future__ import annotations

import pytest

from strata.plans.catalog import delivered, state
from strata.session import new_run_dir
from strata.sources.delivered import lay_out_by_day


@pytest.fixture(scope="module")
def by_day(spark, sf001):
    root = new_run_dir(spark, "by-day")
    lay_out_by_day(spark, sf001, root, ["members", "participation"])
    return root


@pytest.mark.parametrize("limit", [{}, {"before": "2026-12-10"}, {"through": "2026-12-10"}])
def test_states_are_the_same_by_day(spark, sf001, by_day, limit):
    for table in ("members", "participation"):
        want, got = (state(spark, folder, table, **limit) for folder in (sf001, by_day))
        assert want.columns == got.columns
        assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0


def test_day_limits_skip_folders(spark, by_day):
    plan = delivered(spark, by_day, "members", before="2026-12-10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(drop_date" in plan
