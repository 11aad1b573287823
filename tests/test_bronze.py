"""First-arrival ingest: one row per key for the life of the stream."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from strata.session import new_run_dir
from strata.streaming.bronze import ingest, read_bronze

SCHEMA = StructType([StructField("id", LongType()), StructField("kind", StringType()), StructField("value", IntegerType())])


def land(spark, root, day, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/things/{day}")


def test_first_arrivals_outlive_restarts_without_earlier_bronze(spark):
    root = new_run_dir(spark, "first-arrivals")

    def run(number):
        # Every run writes to a folder of its own, so only the stream's state can know the earlier keys.
        ingest(spark, f"{root}/landing/things", f"{root}/bronze-{number}", f"{root}/checkpoint", SCHEMA, ["id", "kind"], mode="first", rules=["id"])
        rows = read_bronze(spark, f"{root}/bronze-{number}")
        return None if rows is None else sorted((r["id"] or 0, r["kind"] or "", r["value"]) for r in rows.collect())

    land(spark, root, "2026-01-01", [(1, "a", 10), (1, "a", 11), (None, "a", 12), (2, None, 13)])
    assert run(1) == [(0, "a", 12), (1, "a", 10), (2, "", 13)]
    land(spark, root, "2026-01-02", [(1, "a", 20), (1, "b", 21), (None, "a", 22), (2, None, 23), (3, "a", None)])
    assert run(2) == [(1, "b", 21), (3, "a", None)]
    assert run(3) is None
    land(spark, root, "2026-01-03", [(3, "a", 30)])
    assert run(4) in (None, [])
