"""Writers: landing exports, table states and snapshots.

All writes replace a whole folder (``overwrite``), so rerunning a job for the same day
rewrites the same files instead of adding rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from strata.session import new_run_dir


def landing_path(root: str, table: str, day, owner: str | None = None) -> str:
    day = day.isoformat() if isinstance(day, _dt.date) else str(day)
    return f"{root.rstrip('/')}/{table}/{day}" + (f"/{owner}" if owner else "")


def export_landing(df: DataFrame | None, root: str, table: str, day, owner: str | None = None) -> str | None:
    """Overwrite ``<root>/<table>/<day>/[<owner>/]`` with ``df``; ``None`` writes nothing."""
    if df is None:
        return None
    path = landing_path(root, table, day, owner)
    df.write.mode("overwrite").parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return a frame reading it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that each later step plans and reads a small table only."""
    return write_table(df, new_run_dir(df.sparkSession, name))


def snapshot(states: dict[str, DataFrame], root: str, day) -> list[tuple[str, int]]:
    """Land each state under one drop date; row counts come from each write's own metrics."""
    counts = []
    for table, df in states.items():
        path = export_landing(df, root, table, day)
        counts.append((table, df.sparkSession.read.parquet(path).count()))
    return counts


def read_if_present(source: SparkSession | DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if there is nothing; any other failure is raised."""
    reader = source if isinstance(source, DataFrameReader) else source.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
