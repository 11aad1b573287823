"""Audits of what was delivered: missing, late and repeated landing drops, and keys without a parent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import delivered, state
from strata.plans.entities import entity, sql_columns
from strata.sources.delivered import DELIVERY_COLUMNS, DROP_DATE_SQL, drop_date, state_sql

AUDITED = (
    "sport_types", "addresses", "members", "clubs", "club_sports", "affiliations", "memberships", "membership_payments", "competitions",
    "competition_waitlist", "participation", "results", "club_weather_monitoring", "weather_stations", "club_weather_daily",
)

# Child table -> its foreign keys and the table that each one points to.
FOREIGN_KEYS = {
    "members": {"address_id": "addresses"},
    "clubs": {"address_id": "addresses"},
    "club_sports": {"club_id": "clubs", "sport_type_id": "sport_types"},
    "affiliations": {"member_id": "members", "club_id": "clubs"},
    "memberships": {"member_id": "members"},
    "membership_payments": {"member_id": "members", "membership_id": "memberships"},
    "competitions": {"address_id": "addresses", "host_club_id": "clubs", "sport_type_id": "sport_types"},
    "participation": {"competition_id": "competitions", "member_id": "members", "club_id": "clubs"},
    "competition_waitlist": {
        "competition_id": "competitions", "member_id": "members", "club_id": "clubs", "promoted_participation_id": "participation",
    },
    "results": {"participation_id": "participation"},
}


def landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows of every table and day, days without a drop included.

    ``repeated_rows`` counts further copies of a file's row, ``late_files`` files written on a later date than their
    drop's. Rows whose path has no date come under a null ``drop_date``.
    """
    tables = [delivered(spark, source_dir, t).select(F.lit(t).alias("table_name"), *DELIVERY_COLUMNS) for t in AUDITED]
    rows = reduce(DataFrame.unionByName, tables).groupBy("table_name", "source_file", "file_row").agg(
        F.count(F.lit(1)).alias("copies"), F.max("file_modified_at").alias("written")
    )
    files = rows.groupBy("table_name", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("copies"), F.max("written").alias("written")
    )
    day = drop_date(F.col("source_file"))
    drops = files.groupBy("table_name", day.alias("drop_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("delivered_rows"),
        F.sum(F.col("copies") - F.col("rows")).alias("repeated_rows"),
        F.count_if(F.to_date("written") > day).alias("late_files"),
    )
    # The span of days needs only the paths, which a scan of that one column gives.
    span = files.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("drop_date"))
    calendar = days.withColumn("table_name", F.explode(F.array(*map(F.lit, AUDITED))))
    undated = drops.where("drop_date IS NULL").select("drop_date", "table_name")
    counts = ("files", "delivered_rows", "repeated_rows", "late_files")
    found = drops.withColumnsRenamed({"table_name": "t", "drop_date": "d"})
    same = (F.col("t") == F.col("table_name")) & F.col("d").eqNullSafe(F.col("drop_date"))
    return calendar.unionByName(undated).join(found, same, "left").select(
        "table_name", "drop_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every foreign key, current rows without a key, without a parent, and with a parent that came later.

    All keys are counted by value and day before they meet their parents, so a key that many rows share is one row.
    """
    links = []
    for child, keys in FOREIGN_KEYS.items():
        rows = state(spark, source_dir, child, columns=list(keys), clean=False, keep_delivery=True)
        pairs = F.array(*(F.struct(F.lit(c).alias("child_column"), F.lit(p).alias("parent_table"), F.col(c).cast("long").alias("key")) for c, p in keys.items()))
        links.append(rows.select(F.lit(child).alias("child_table"), drop_date(F.col("source_file")).alias("day"), F.inline(pairs)))
    counted = reduce(DataFrame.unionByName, links).groupBy("child_table", "child_column", "parent_table", "key", "day").count()

    parents = []
    for parent in dict.fromkeys(p for keys in FOREIGN_KEYS.values() for p in keys.values()):
        rows = delivered(spark, source_dir, parent).select(F.col(entity(parent).business_key[0]).alias("id"), drop_date(F.col("source_file")).alias("day"))
        parents.append(rows.groupBy("id").agg(F.min("day").alias("since")).select(F.lit(parent).alias("parent"), "id", "since"))
    index = reduce(DataFrame.unionByName, parents)

    met = counted.join(index, (F.col("parent_table") == F.col("parent")) & (F.col("key") == F.col("id")), "left")
    n = F.col("count")
    sums = {
        "child_rows": n,
        "nulls": F.when(F.col("key").isNull(), n),
        "orphans": F.when(F.col("key").isNotNull() & F.col("id").isNull(), n),
        "late_parents": F.when(F.col("since") > F.col("day"), n),
    }
    found = met.groupBy("child_table", "child_column").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    declared = [(child, column, parent) for child, keys in FOREIGN_KEYS.items() for column, parent in keys.items()]
    names = spark.createDataFrame(declared, "child_table string, child_column string, parent_table string")
    return names.join(found, ["child_table", "child_column"], "left").select(*names.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums))


# -- the same queries in SQL, over the delivered tables registered as views ----------------


def _landing_audit_sql() -> str:
    rows = " UNION ALL ".join(f"SELECT '{t}' AS table_name, source_file, file_row, file_modified_at, {DROP_DATE_SQL} AS d FROM {t}" for t in AUDITED)
    names = ", ".join(f"('{t}')" for t in AUDITED)
    return f"""
WITH r AS ({rows}),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM r), (SELECT MAX(d) FROM r), INTERVAL 1 DAY)) AS DATE) AS d),
grid AS (SELECT t.table_name, days.d FROM (VALUES {names}) t(table_name), days UNION ALL SELECT DISTINCT table_name, d FROM r WHERE d IS NULL)
SELECT g.table_name, g.d AS drop_date, COUNT(DISTINCT r.source_file) AS files, COUNT(DISTINCT (r.source_file, r.file_row)) FILTER (WHERE r.source_file IS NOT NULL) AS delivered_rows,
       COUNT(r.source_file) - COUNT(DISTINCT (r.source_file, r.file_row)) FILTER (WHERE r.source_file IS NOT NULL) AS repeated_rows,
       COUNT(DISTINCT r.source_file) FILTER (WHERE CAST(r.file_modified_at AS DATE) > r.d) AS late_files
FROM grid g LEFT JOIN r ON r.table_name = g.table_name AND r.d IS NOT DISTINCT FROM g.d
GROUP BY g.table_name, g.d
"""


def _orphan_keys_sql() -> str:
    parts = []
    for child, keys in FOREIGN_KEYS.items():
        columns = [*sql_columns(child), ("source_file", "path")]
        rows = state_sql(child, list(entity(child).business_key), columns, clean=False)
        for column, parent in keys.items():
            first = f"(SELECT {entity(parent).business_key[0]} AS id, MIN({DROP_DATE_SQL}) AS since FROM {parent} GROUP BY 1)"
            parts.append(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.{column} IS NULL) AS nulls, COUNT(*) FILTER (WHERE c.{column} IS NOT NULL AND p.id IS NULL) AS orphans,
       COUNT(*) FILTER (WHERE p.since > {DROP_DATE_SQL.replace('source_file', 'c.source_file')}) AS late_parents
FROM {rows} c LEFT JOIN {first} p ON p.id = c.{column}""")
    return " UNION ALL ".join(parts)


LANDING_AUDIT_SQL = _landing_audit_sql()

ORPHAN_KEYS_SQL = _orphan_keys_sql()
