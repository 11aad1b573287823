"""Membership prices from a stored price list, in which each price has the day from which it holds."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import code
from strata.plans.catalog import state
from strata.plans.entities import sql_columns
from strata.plans.rules import BASE_PRICES, OTHER_PRICE
from strata.session import new_run_dir
from strata.sources.delivered import state_sql
from strata.sources.export import write_table

PRICE_LIST_SCHEMA = "membership_type string, valid_from date, price_nok bigint"
PRICE_LIST = (
    *((kind, _dt.date(2000, 1, 1), price) for kind, price in {**BASE_PRICES, "other": OTHER_PRICE}.items()),
    ("youth", _dt.date(2026, 1, 1), 600),
    ("adult", _dt.date(2026, 1, 1), 1350),
)


class AmbiguousPriceError(ValueError):
    """A price list has two prices for one type and day."""


def store_price_list(spark: SparkSession, rows: Iterable[tuple], path: str) -> DataFrame:
    """Write a price list to ``path`` and read it back."""
    return write_table(spark.createDataFrame(list(rows), PRICE_LIST_SCHEMA), path)


def list_prices(memberships: DataFrame, price_list: DataFrame) -> DataFrame:
    """``memberships`` with ``list_price_nok``: the latest price of their type that holds on their first day.

    A missing type, or one without a price by then, costs as much as ``other``. Prices of a type are gathered in one array, so every
    membership meets one row and is never multiplied.
    """
    prices = price_list.select(code(F.col("membership_type")).alias("kind"), "valid_from", "price_nok")
    twice = prices.groupBy("kind", "valid_from").count().where("count > 1").first()
    if twice is not None:
        raise AmbiguousPriceError(f"several prices of {twice['kind']} from {twice['valid_from']}")
    steps = prices.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("valid_from", F.col("price_nok").alias("price"))), asc=False).alias("steps"))
    others = steps.where("kind = 'other'").select(F.col("steps").alias("other_steps"))

    def on_first_day(steps: str):
        return F.get(F.filter(steps, lambda step: step["valid_from"] <= F.col("start_date")), 0)

    rows = memberships.withColumn("kind", code(F.col("membership_type"))).join(F.broadcast(steps), "kind", "left").join(F.broadcast(others), how="left")
    held = F.coalesce(on_first_day("steps"), on_first_day("other_steps"))
    return rows.withColumn("list_price_nok", held["price"]).select(*memberships.columns, "list_price_nok")


def price_memberships(spark: SparkSession, source_dir: str, price_list_path: str | None = None) -> DataFrame:
    """What every membership should cost by the price list, and by how much its charge deviates.

    Without ``price_list_path`` the built-in list is stored first and read from there.
    """
    prices = spark.read.parquet(price_list_path) if price_list_path else store_price_list(spark, PRICE_LIST, f"{new_run_dir(spark, 'prices')}/price_list")
    rows = state(spark, source_dir, "memberships", columns=["membership_type", "start_date", "price_nok"])
    rows = rows.select("membership_id", code(F.col("membership_type")).alias("membership_type"), "start_date", "price_nok")
    return list_prices(rows, prices).withColumn("difference_nok", F.col("price_nok") - F.col("list_price_nok"))


PRICE_MEMBERSHIPS_SQL = f"""
WITH p(kind, valid_from, price) AS (VALUES {', '.join(f"('{k}', DATE '{d}', CAST({n} AS BIGINT))" for k, d, n in PRICE_LIST)}),
s AS (SELECT membership_id, lower(membership_type) AS membership_type, start_date, price_nok
      FROM {state_sql("memberships", ["membership_id"], sql_columns("memberships"))} x),
l AS (SELECT s.*, COALESCE(
        (SELECT arg_max(price, valid_from) FROM p WHERE kind = s.membership_type AND valid_from <= s.start_date),
        (SELECT arg_max(price, valid_from) FROM p WHERE kind = 'other' AND valid_from <= s.start_date)) AS list_price_nok FROM s)
SELECT *, price_nok - list_price_nok AS difference_nok FROM l
"""
