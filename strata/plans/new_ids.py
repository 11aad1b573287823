"""Id ranges for the rows that each day brought, kept in the lasting ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import delivered
from strata.session import lasting_dir
from strata.sources.delivered import DROP_DATE_SQL, drop_date
from strata.sources.ledger import IdLedger

# Tables whose ids the ledger gives, with their key.
LEDGER_TABLES = {"addresses": "address_id", "members": "member_id", "competitions": "competition_id"}


def first_arrivals(rows: DataFrame, table: str, key: str) -> DataFrame:
    """For every key the day of its first drop and the ledger name of whoever brought it.

    Addresses come with new clubs or with new members; if both bring one on the same day, it belongs to the club.
    """
    by_club = F.contains("source_file", F.lit("/clubs/")) if table == "addresses" else F.lit(False)
    arrival = F.struct(drop_date(F.col("source_file")).alias("run_date"), (~by_club).alias("later"), by_club.alias("by_club"))
    first = rows.where(drop_date(F.col("source_file")).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(arrival).alias("first"))
    owner = F.when(F.col("first.by_club"), "addresses::clubs").otherwise("addresses::members")
    name = owner if table == "addresses" else F.lit(table)
    return first.select("id", "first.run_date", name.alias("table_name"), F.col("first.by_club").cast("int").alias("turn"))


def id_ledger(spark: SparkSession, source_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Reserve ids for the new rows of every day, and return the range of each table, owner and day.

    What a table's earliest drop holds is its opening stock and keeps its ids. The ledger is lasting: days that it
    knows keep their ranges, and later days go on from the last one.
    """
    ledger = IdLedger(spark, ledger_dir or lasting_dir(spark, "id_ledger", source_dir))
    ranges = []
    for table, key in LEDGER_TABLES.items():
        arrivals = first_arrivals(delivered(spark, source_dir, table), table, key)
        days = arrivals.groupBy("table_name", "run_date", "turn").agg(F.count(F.lit(1)).alias("n_rows"), F.max("id").alias("largest"))
        opening = days.agg(F.min("run_date").alias("day"), F.min_by("largest", F.struct("run_date", -F.col("largest"))).alias("largest")).first()
        new_days = days.where(F.col("run_date") > F.lit(opening["day"]).cast("date"))
        ranges.append(ledger.reserve_days(table, new_days, opening["largest"] or 0))
    return reduce(DataFrame.unionByName, ranges).select("table_name", "run_date", "start_id", "end_id", "n_rows")


def _id_ledger_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS t, {key} AS id, {DROP_DATE_SQL} AS d, {"contains(source_file, '/clubs/')" if table == 'addresses' else 'FALSE'} AS by_club FROM {table}"
        for table, key in LEDGER_TABLES.items()
    )
    return f"""
WITH r AS (SELECT * FROM ({rows}) x WHERE d IS NOT NULL),
firsts AS (SELECT t, id, MIN(d) AS d FROM r GROUP BY t, id),
owned AS (SELECT f.t, f.id, f.d, bool_or(r.by_club) AS by_club FROM firsts f JOIN r ON r.t = f.t AND r.id = f.id AND r.d = f.d GROUP BY f.t, f.id, f.d),
opening AS (SELECT t, MIN(d) AS d FROM owned GROUP BY t),
held AS (SELECT o.t, MAX(o.id) AS largest FROM owned o JOIN opening p ON p.t = o.t AND p.d = o.d GROUP BY o.t),
days AS (SELECT o.t, o.d, o.by_club, COUNT(*) AS n FROM owned o JOIN opening p ON p.t = o.t AND o.d > p.d GROUP BY o.t, o.d, o.by_club),
ends AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY t ORDER BY d, by_club) AS BIGINT) AS upto FROM days)
SELECT CASE WHEN e.t = 'addresses' THEN CASE WHEN by_club THEN 'addresses::clubs' ELSE 'addresses::members' END ELSE e.t END AS table_name,
       e.d AS run_date, h.largest + upto - n AS start_id, h.largest + upto AS end_id, n AS n_rows
FROM ends e JOIN held h ON h.t = e.t
"""


ID_LEDGER_SQL = _id_ledger_sql()
