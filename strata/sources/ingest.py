"""Ingest metadata stamped on every landed row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ingest_ts

INGEST_TS, INGEST_DATE, SOURCE_FILE = "_ingest_ts", "_ingest_date", "_source_file"
DEFAULT_RUN_TS = "2026-12-20 00:00:00"


def utc_date(ts):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def add_ingest_columns(df: DataFrame, run_ts: str | _dt.datetime = DEFAULT_RUN_TS, path_col: str = "source_file") -> DataFrame:
    """Add ``_ingest_ts``, ``_ingest_date`` and ``_source_file`` from the landing path.

    ``_ingest_ts`` depends only on the drop date in the path (and ``run_ts`` for undated or
    current drops), so rebuilding bronze later gives the same history.
    """
    ts = ingest_ts(F.col(path_col), run_ts)
    return df.withColumns(
        {INGEST_TS: ts, INGEST_DATE: utc_date(ts), SOURCE_FILE: F.col(path_col)}
    )
