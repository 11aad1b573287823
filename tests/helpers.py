"""Comparison helpers: order-insensitive row multisets, doubles compared with a tolerance."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

TABLES = (
    "sport_types", "addresses", "members", "clubs", "affiliations", "memberships", "membership_payments",
    "competitions", "competition_waitlist", "participation", "results", "club_weather_daily",
    "club_sports", "club_weather_monitoring", "weather_stations", "member_changes",
)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3f}") if isinstance(v, float) else (1, repr(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
