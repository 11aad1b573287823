"""Date and time expressions: drop dates, ingest times, ages and calendar parts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landing path segment that is a drop date: landing/<table>/<yyyy-MM-dd>/[<owner>/]part-...
_DATE_SEGMENT = r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"

# Ingest time of a past drop: the drop date at 10:30:00 plus a spread of up to 4019 seconds.
INGEST_BASE_SECONDS = 10 * 3600 + 30 * 60
INGEST_SPREAD_SECONDS = 4020


def utc_instant(value: str | _dt.datetime | _dt.date) -> Column:
    """A literal UTC instant, independent of the session time zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | _dt.date) -> Column:
    """A literal date."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def parse_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def at_time(date_col: Column, hour: int, minute: int = 0, second: int = 0) -> Column:
    """The UTC instant of a date at a time of day."""
    seconds = F.unix_date(date_col).cast("long") * 86400 + F.lit(hour * 3600 + minute * 60 + second)
    return F.timestamp_seconds(seconds)


def drop_date_text(path: Column) -> Column:
    """The first ``yyyy-MM-dd`` path segment, or NULL when there is none."""
    found = F.regexp_extract(path, _DATE_SEGMENT, 2)
    return F.when(found != F.lit(""), found)


def drop_date(path: Column) -> Column:
    """The drop date of a landing path; NULL when absent or not a real calendar date."""
    return F.try_to_date(drop_date_text(path), "yyyy-MM-dd")


def ingest_ts(path: Column, run_ts: str | _dt.datetime) -> Column:
    """When a landing row counts as ingested.

    A past drop date D gets D at 10:30:00 plus ``|hash(D)| mod 4020`` seconds, where ``hash``
    is Spark's Murmur3 of the ten characters. Every row of one drop shares the instant, and a
    later drop always sorts later. A path without a date, or a drop dated on or after the run
    day, gets ``run_ts``.
    """
    text = drop_date_text(path)
    day = F.try_to_date(text, "yyyy-MM-dd")
    run = utc_instant(run_ts)
    run_day = (_dt.datetime.fromisoformat(run_ts) if isinstance(run_ts, str) else run_ts).date()
    spread = F.abs(F.hash(text).cast("long")) % F.lit(INGEST_SPREAD_SECONDS)
    past = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + F.lit(INGEST_BASE_SECONDS) + spread)
    return F.when(day.isNotNull() & (day < F.lit(run_day)), past).otherwise(run)


def age_on(day: Column, birth: Column) -> Column:
    """Age as ``floor(days / 365.25)``; one below the calendar age on some birthdays."""
    return F.floor(F.datediff(day, birth) / F.lit(365.25)).cast("int")


def weekday(day: Column) -> Column:
    """Day of the week with Monday as 0."""
    return F.weekday(day)


def midnight_days_before(as_of: str | _dt.date, days: int) -> Column:
    """The instant ``as_of - days`` at 00:00:00 UTC."""
    return utc_instant(parse_date(as_of) - _dt.timedelta(days=days))


def noon(as_of: str | _dt.date) -> Column:
    """The instant ``as_of`` at 12:00:00 UTC."""
    d = parse_date(as_of)
    return utc_instant(_dt.datetime(d.year, d.month, d.day, 12))



def ingest_times_sql(table: str, run_ts: str = "2026-12-20 00:00:00") -> str:
    """SQL (DuckDB) of :func:`ingest_ts` per distinct ``source_file`` of ``table``.

    Returns a subquery with columns ``source_file`` and ``_ingest_ts``. Spark's ``hash`` is
    Murmur3 with seed 42 over the ten characters of the drop date: full 4-byte blocks read
    little-endian, each trailing byte mixed as its own block, arithmetic modulo 2^32 on
    HUGEINT. Each step is a named column, so the text stays small.
    """
    m = "4294967296"
    steps = [("d", f"NULLIF(regexp_extract(source_file, '{_DATE_SEGMENT}', 2), '')")]
    steps += [(f"b{i}", f"CAST(ascii(substr(d, {i + 1}, 1)) AS HUGEINT)") for i in range(10)]
    blocks = ["(b0 | (b1 << 8) | (b2 << 16) | (b3 << 24))", "(b4 | (b5 << 8) | (b6 << 16) | (b7 << 24))", "b8", "b9"]
    prev = "CAST(42 AS HUGEINT)"
    for j, k in enumerate(blocks):
        steps += [
            (f"a{j}", f"({k} * 3432918353) % {m}"),
            (f"r{j}", f"((a{j} << 15) | (a{j} >> 17)) % {m}"),
            (f"q{j}", f"(r{j} * 461845907) % {m}"),
            (f"x{j}", f"xor({prev}, q{j})"),
            (f"y{j}", f"((x{j} << 13) | (x{j} >> 19)) % {m}"),
            (f"h{j}", f"(y{j} * 5 + 3864292196) % {m}"),
        ]
        prev = f"h{j}"
    steps += [
        ("f0", f"xor({prev}, 10)"),
        ("f1", "xor(f0, f0 >> 16)"),
        ("f2", f"(f1 * 2246822507) % {m}"),
        ("f3", "xor(f2, f2 >> 13)"),
        ("f4", f"(f3 * 3266489909) % {m}"),
        ("f5", "xor(f4, f4 >> 16)"),
        ("signed_hash", f"CASE WHEN f5 >= 2147483648 THEN f5 - {m} ELSE f5 END"),
        ("spread", f"CAST(abs(signed_hash) % {INGEST_SPREAD_SECONDS} AS INTEGER)"),
        ("day", "TRY_CAST(d AS DATE)"),
        (
            "_ingest_ts",
            f"CASE WHEN day IS NOT NULL AND day < DATE '{run_ts[:10]}' "
            f"THEN CAST(day AS TIMESTAMP) + to_seconds({INGEST_BASE_SECONDS} + spread) ELSE TIMESTAMP '{run_ts}' END",
        ),
    ]
    return f"(SELECT source_file, _ingest_ts FROM {chain_sql(f'(SELECT DISTINCT source_file FROM {table})', steps)})"


def chain_sql(base: str, steps) -> str:
    """Nest one subquery per named step so every intermediate value is computed once."""
    q = base
    for i, (name, expr) in enumerate(steps):
        q = f"(SELECT *, {expr} AS {name} FROM {q} AS s{i})"
    return q
