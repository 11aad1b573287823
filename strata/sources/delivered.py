"""Delivered tables: landing rows with their delivery columns, and states derived from them.

A delivered table holds every row ever landed for one source table. Each row ends with
``source_file`` (``landing/<table>/<yyyy-MM-dd>/[<owner>/]part-...``), ``file_modified_at``
and ``file_row``. The state of a table on a day is the latest delivered row per key among
the drops dated up to that day, latest meaning the greatest drop date, then file time, then
path, then row index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import drop_date, parse_date
from strata.functions.text import clean_strings
from strata.operators.latest import latest_per_key
from strata.operators.schema import cast_to, utc_timestamps
from strata.sources.export import read_if_present

DELIVERY_COLUMNS = ("source_file", "file_modified_at", "file_row")
DROP_DATE = "_drop_date"
DAY = "drop_date"
DELIVERY_ORDER = ("file_modified_at", "source_file", "file_row")


def table_path(source_dir: str, table: str) -> str:
    """Where a delivered table lives inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def lay_out_by_day(spark: SparkSession, source_dir: str, target_dir: str, tables: Sequence[str]) -> None:
    """Copy delivered tables into ``target_dir`` with a folder for each drop date.

    Jobs read the copy like the original, but a job for one day opens only the drops before it. A
    large day is split over several files by path and row.
    """
    for table in tables:
        rows = spark.read.parquet(table_path(source_dir, table)).withColumn(DAY, drop_date(F.col("source_file")))
        rows.repartitionByRange(DAY, "source_file", "file_row").write.partitionBy(DAY).parquet(table_path(target_dir, table))


def read_delivered(spark: SparkSession, source_dir: str, table: str, schema=None, *, before=None, through=None) -> DataFrame:
    """Read one delivered table; UTC wall-clock timestamps become instants.

    With a declared ``schema`` the columns are selected and cast to it, so a drifted file
    can neither add nor reorder columns. ``before`` or ``through`` limits the drops by date; on a
    table laid out by day, whole folders are skipped. ``source_dir`` may go on, after commas, with folders that jobs have
    exported landing drops to; their rows count as delivered, too.
    """
    source_dir, *exports = source_dir.split(",")
    df = utc_timestamps(drops_through(spark.read.parquet(table_path(source_dir, table)), before=before, through=through).drop(DAY))
    if schema is not None:
        df = cast_to(df, schema)
    for folder in exports:
        rows = exported_rows(spark, folder, table)
        if rows is not None:
            df = df.unionByName(cast_to(drops_through(rows, before=before, through=through), df.schema))
    return df


def exported_rows(spark: SparkSession, landing_dir: str, table: str) -> DataFrame | None:
    """The rows of ``table`` in a landing folder, with delivery columns from the files themselves; ``None`` without any."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    files = read_if_present(reader, f"{landing_dir}/{table}")
    return None if files is None else files.select(
        "*",
        F.regexp_extract(F.col("_metadata.file_path"), r"/(landing/.*)$", 1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.row_index").alias("file_row"),
    )


def with_drop_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DROP_DATE, drop_date(F.col("source_file")))


def drops_through(df: DataFrame, *, before=None, through=None) -> DataFrame:
    """Rows of drops dated before ``before`` or on or before ``through`` (a date)."""
    if before is not None and through is not None:
        raise ValueError("give before or through, not both")
    d = F.col(DAY) if DAY in df.columns else drop_date(F.col("source_file"))
    if before is not None:
        return df.where(d < F.lit(parse_date(before)))
    if through is not None:
        return df.where(d <= F.lit(parse_date(through)))
    return df


def current_state(
    df: DataFrame,
    keys: Sequence[str],
    *,
    clean: bool = False,
    keep_delivery: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The latest delivered row per key of ``df``, which ``read_delivered`` can limit to the drops up to a day.

    The pick is a map-side-combined aggregate (see :mod:`strata.operators.latest`). Its row
    struct hides column use from the optimizer, so callers that need only some columns name
    them in ``columns``: the projection happens before the aggregate and reaches the scan.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([*keys, *columns, *DELIVERY_COLUMNS]))
        df = df.select(*wanted)
    scoped = df.withColumn(DROP_DATE, drop_date(F.col("source_file")))
    state = latest_per_key(scoped, keys, [DROP_DATE, *DELIVERY_ORDER])
    state = state.drop(DROP_DATE)
    if not keep_delivery:
        state = state.drop(*DELIVERY_COLUMNS)
    if clean:
        state = clean_strings(state)
    return state


def strip_delivery(df: DataFrame) -> DataFrame:
    return df.drop(*DELIVERY_COLUMNS)


# SQL forms of the same state, for checking queries against an independent SQL engine
# (DuckDB) where each delivered table is registered as a view under its own name.
DROP_DATE_SQL = (
    "TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)"
)


def state_sql(table: str, keys: list[str], columns: list[tuple[str, str]], *, before: str | None = None,
              through: str | None = None, clean: bool = True) -> str:
    """SQL text of :func:`current_state` for one table: latest row per key, strings cleaned.

    ``columns`` are ``(name, kind)`` pairs; kind ``string`` columns are trimmed of spaces and
    blanks become NULL when ``clean`` is set.
    """
    where = []
    if before:
        where.append(f"{DROP_DATE_SQL} < DATE '{before}'")
    if through:
        where.append(f"{DROP_DATE_SQL} <= DATE '{through}'")
    cond = f"WHERE {' AND '.join(where)}" if where else ""
    sel = ", ".join(
        f"NULLIF(TRIM({n}, ' '), '') AS {n}" if clean and k == "string" else n for n, k in columns
    )
    return (
        f"(SELECT {sel} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {', '.join(keys)} ORDER BY "
        f"{DROP_DATE_SQL} DESC NULLS LAST, file_modified_at DESC NULLS LAST, source_file DESC NULLS LAST, "
        f"file_row DESC NULLS LAST) AS _rn FROM {table} {cond}) WHERE _rn = 1)"
    )
