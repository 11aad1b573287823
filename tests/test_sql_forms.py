"""Each query against its SQL form run by DuckDB over the same delivered tables (sf0.01)."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows, rows_of
from strata.plans import  silver


@pytest.mark.parametrize("name", sorted(silver.FLOW_HISTORY_SQL))
def test_entity_history_matches_sql(spark, sf001, name):
    assert_same_rows(rows_of(silver.history(spark, sf001, name)), duckdb_rows(silver.FLOW_HISTORY_SQL[name], sf001))


def test_bronze_modes_match_sql(spark, sf001):
    from strata.operators.latest import first_per_key
    from strata.plans.catalog import bronze_rows
    from strata.plans.entities import COMPETITIONS, CLUB_WEATHER_DAILY, MEMBERS
    from strata.streaming.bronze import ARRIVAL_ORDER, latest_per_day

    ingest = ["_ingest_ts", "_ingest_date", "_source_file"]
    first = first_per_key(bronze_rows(spark, sf001, "competitions"), ["competition_id"], list(ARRIVAL_ORDER))
    assert_same_rows(rows_of(first.select(*COMPETITIONS.source_columns, *ingest)), duckdb_rows(silver.DEDUP_FIRST_SQL, sf001))
    weather = first_per_key(bronze_rows(spark, sf001, "club_weather_daily"), ["weather_date", "club_id"], list(ARRIVAL_ORDER))
    assert_same_rows(rows_of(weather.select(*CLUB_WEATHER_DAILY.source_columns, *ingest)),
                     duckdb_rows(silver.CLUB_WEATHER_DAILY_BRONZE_SQL, sf001))
    daily = latest_per_day(bronze_rows(spark, sf001, "members"), ["member_id"])
    assert_same_rows(rows_of(daily.select(*MEMBERS.source_columns, *ingest)), duckdb_rows(silver.DEDUP_DAILY_SQL, sf001))
