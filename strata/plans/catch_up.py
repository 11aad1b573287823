"""Missed nights of the membership and payment jobs, made up for day by day.

Every day starts from the state that the day before left. End states stay in a lasting folder, so the next
run goes on from them, and a range may be run in parts.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.operators.changes import replace_rows
from strata.plans import memberships as ms
from strata.plans.catalog import state
from strata.plans.jobs import apply_changes
from strata.plans.members import drop_of
from strata.session import lasting_dir
from strata.sources.export import kept, read_if_present, write_table

KEYS = {"members": "member_id", "memberships": "membership_id", "membership_payments": "payment_id"}


def start_state(spark: SparkSession, source_dir: str, first_day: _dt.date, state_dir: str) -> dict[str, DataFrame]:
    """What an earlier run left for the day before ``first_day``, or else the tables as delivered by then."""
    day = first_day - _dt.timedelta(days=1)
    left = {table: read_if_present(spark, f"{state_dir}/state/{table}/{day}") for table in KEYS}
    if all(table is not None for table in left.values()):
        return left
    return {table: kept(state(spark, source_dir, table, before=first_day), f"delivered-{table}") for table in KEYS}


def run_day(spark: SparkSession, source_dir: str, day: _dt.date, before: dict[str, DataFrame], state_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Take in the day's drop, then run both jobs; returns the end state and the exported changes."""
    today = {}
    for table, key in KEYS.items():
        drop = kept(drop_of(spark, source_dir, table, str(day)), f"drop-of-{table}")
        today[table] = replace_rows(before[table], drop, [key])
    # Members are only read by the jobs, so what the drop leaves is their end state.
    today["members"] = write_table(today["members"], f"{state_dir}/state/members/{day}")
    exported = []
    for table, job in (("memberships", ms.memberships_day), ("membership_payments", lambda *job: ms.payments_day(*job, cap=None))):
        after, changes = job(spark, source_dir, str(day), today)
        full = after.join(changes.select(KEYS[table]), KEYS[table], "left_semi")
        written = apply_changes(spark, state_dir, table, [KEYS[table]], today[table], changes, day, full_rows=full)
        today[table] = spark.read.parquet(f"{state_dir}/state/{table}/{day}")
        exported.append(written.select(
            F.lit(day).alias("run_date"), F.lit(table).alias("entity"), F.col(KEYS[table]).alias("id"), "member_id", "change", "status"
        ))
    return today, exported[0].unionByName(exported[1])


def membership_catch_up(
    spark: SparkSession, source_dir: str, first_day: str = "2026-12-15", last_day: str = "2026-12-19", state_dir: str | None = None
) -> DataFrame:
    """Run the membership and payment jobs for every day from ``first_day`` to ``last_day``; one row for each exported row.

    No batch is capped, as several nights have piled up. Changes go to ``landing/`` and end states to ``state/``
    under ``state_dir``, by default a lasting folder of this source.
    """
    state_dir = state_dir or lasting_dir(spark, "membership_catch_up", source_dir)
    first, last = parse_date(first_day), parse_date(last_day)
    if last < first:
        raise ValueError("last_day is before first_day")
    left = start_state(spark, source_dir, first, state_dir)
    exported = []
    for n in range((last - first).days + 1):
        left, changes = run_day(spark, source_dir, first + _dt.timedelta(days=n), left, state_dir)
        exported.append(changes)
    return reduce(DataFrame.unionByName, exported)
