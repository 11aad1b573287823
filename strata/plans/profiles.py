"""Aggregates and small reports over table states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.draws import draw
from strata.functions.draws import draw_sql as _draw_sql
from strata.plans.catalog import delivered, state
from strata.plans.entities import SILVER_ENTITIES, entity
from strata.plans.rules import outdoor_factor, season_factor
from strata.plans.entities import sql_columns as _cols
from strata.sources.delivered import state_sql as _state


def area_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (municipality, county): count, smallest street, mean coordinates, postal codes."""
    a = state(spark, source_dir, "addresses", columns=["municipality_name", "county_name", "street_address", "latitude", "longitude", "postal_code"])
    return a.groupBy(F.col("municipality_name").alias("municipality"), F.col("county_name").alias("county")).agg(
        F.count(F.lit(1)).alias("addresses"),
        F.min("street_address").alias("sample_street"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
        F.sort_array(F.collect_set("postal_code")).alias("postal_codes"),
    )


def group_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active club ids per municipality as an ascending list, with their number."""
    clubs = state(spark, source_dir, "clubs", columns=["is_active", "address_id"]).where(F.col("is_active") == F.lit(True))
    addrs = state(spark, source_dir, "addresses", columns=["municipality_name"]).select(
        "address_id", F.col("municipality_name").alias("municipality"))
    c = clubs.join(addrs, "address_id", "inner").where(F.col("municipality").isNotNull())
    return c.groupBy("municipality").agg(
        F.sort_array(F.collect_list("club_id")).alias("club_ids"), F.count(F.lit(1)).alias("clubs")
    )


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest delivered id per keyed table, 0 when there is none; one scan per table."""
    parts = []
    for e in SILVER_ENTITIES:
        first = e.source_columns[0]
        parts.append(
            delivered(spark, source_dir, e.name).agg(F.coalesce(F.max(first), F.lit(0)).cast("long").alias("max_id"))
            .select(F.lit(e.name).alias("table_name"), "max_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_n(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently created competitions (a global top-n)."""
    c = state(spark, source_dir, "competitions", clean=False, columns=["created_at", "name"])
    order = [F.col("created_at").desc_nulls_last(), F.col("competition_id").desc()]
    top = c.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "competition_id", "created_at", "name")


def cumulative(sports: DataFrame) -> DataFrame:
    """Consecutive ``[range_start, range_end)`` per sport by a running total of weights.

    The sport dimension is fixed and small, so the unpartitioned running sum is cheap.
    """
    s = sports.where(F.col("popularity_weight") > 0).select("sport_type_id", F.col("popularity_weight").alias("weight"))
    w = Window.orderBy("sport_type_id")
    run = F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(
        "sport_type_id", "weight",
        F.coalesce(F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("range_start"), run.alias("range_end"),
        F.sum("weight").over(Window.partitionBy()).alias("total"),
    )


def cumulative_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative(state(spark, source_dir, "sport_types", columns=["popularity_weight"]))


def assign_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sport per member, in proportion to popularity, by a range lookup on a keyed draw.

    The ranges table has one row per sport, a fixed small size, so it is broadcast and the
    range condition is evaluated map-side.
    """
    ranges = cumulative(state(spark, source_dir, "sport_types", columns=["popularity_weight"]))
    members = state(spark, source_dir, "members", clean=False, columns=[]).select("member_id")
    total = ranges.agg(F.max("total").alias("t")).first()["t"] or 0.0
    x = members.withColumn("_x", draw("sport", F.col("member_id")) * F.lit(float(total)))
    r = F.broadcast(ranges.select("sport_type_id", "range_start", "range_end"))
    joined = x.join(r, (F.col("_x") >= F.col("range_start")) & (F.col("_x") < F.col("range_end")), "inner")
    return joined.select("member_id", "sport_type_id")


def seasonal_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popularity times season factor per sport and month 1-12."""
    s = state(spark, source_dir, "sport_types", columns=["season_peak", "is_outdoor", "popularity_weight"])
    months = s.select("sport_type_id", F.lower("season_peak").alias("_season"), "is_outdoor", "popularity_weight",
                      F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    m = F.col("month")
    weight = F.col("popularity_weight") * season_factor(F.col("_season"), m) * outdoor_factor(F.col("is_outdoor"), F.col("_season"), m)
    return months.select("sport_type_id", m.cast("int").alias("month"), weight.alias("weight"))


def keyed_counts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    e = entity(name)
    return delivered(spark, source_dir, name).groupBy(*e.business_key).count()


# -- the same reports in SQL, over the delivered tables registered as views ----------------


_ADDRESSES = _state("addresses", ["address_id"], _cols("addresses"))
_CLUBS = _state("clubs", ["club_id"], _cols("clubs"))
_SPORTS = _state("sport_types", ["sport_type_id"], _cols("sport_types"))
_COMPETITIONS_RAW = _state("competitions", ["competition_id"], _cols("competitions"), clean=False)

AREA_PROFILE_SQL = f"""
SELECT municipality_name AS municipality, county_name AS county, COUNT(*) AS addresses,
       MIN(street_address) AS sample_street, AVG(latitude) AS mean_latitude, AVG(longitude) AS mean_longitude,
       COALESCE(list_sort(list_distinct(list(postal_code) FILTER (WHERE postal_code IS NOT NULL))), []::VARCHAR[]) AS postal_codes
FROM {_ADDRESSES} a
GROUP BY 1, 2
"""

GROUP_INDEX_SQL = f"""
SELECT a.municipality_name AS municipality, list_sort(list(c.club_id)) AS club_ids, COUNT(*) AS clubs
FROM {_CLUBS} c JOIN {_ADDRESSES} a ON c.address_id = a.address_id
WHERE c.is_active AND a.municipality_name IS NOT NULL
GROUP BY 1
"""

HIGH_WATER_MARK_SQL = " UNION ALL ".join(
    f"SELECT '{e.name}' AS table_name, CAST(COALESCE(MAX({e.source_columns[0]}), 0) AS BIGINT) AS max_id FROM {e.name}"
    for e in SILVER_ENTITIES
)

TOP_N_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, competition_id DESC) AS INTEGER) AS rank,
       competition_id, created_at, name
FROM {_COMPETITIONS_RAW} c
ORDER BY created_at DESC NULLS LAST, competition_id DESC
LIMIT 20
"""

CUMULATIVE_WEIGHTS_SQL = f"""
SELECT sport_type_id, popularity_weight AS weight,
       COALESCE(SUM(popularity_weight) OVER (ORDER BY sport_type_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS range_start,
       SUM(popularity_weight) OVER (ORDER BY sport_type_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_end,
       SUM(popularity_weight) OVER () AS total
FROM {_SPORTS} s
WHERE popularity_weight > 0
"""

SEASONAL_WEIGHTS_SQL = f"""
SELECT s.sport_type_id, CAST(m.month AS INTEGER) AS month,
       s.popularity_weight
       * CASE WHEN lower(s.season_peak) = 'winter' THEN CASE WHEN m.month IN (11, 12, 1, 2, 3) THEN 3.2 ELSE 0.55 END
              WHEN lower(s.season_peak) = 'summer' THEN CASE WHEN m.month IN (5, 6, 7, 8, 9) THEN 3.0 ELSE 0.65 END
              ELSE 1.15 END
       * CASE WHEN s.is_outdoor IS NULL THEN NULL
              WHEN s.is_outdoor AND COALESCE(lower(s.season_peak) <> 'winter', TRUE) AND m.month IN (11, 12, 1, 2, 3) THEN 0.8
              ELSE 1.0 END AS weight
FROM {_SPORTS} s CROSS JOIN (SELECT range AS month FROM range(1, 13)) m
"""

ASSIGN_WEIGHTED_SQL = f"""
WITH r AS ({CUMULATIVE_WEIGHTS_SQL}),
m AS (SELECT member_id, {_draw_sql("sport", "member_id")} * (SELECT MAX(total) FROM r) AS x
      FROM {_state("members", ["member_id"], _cols("members"), clean=False)} s)
SELECT m.member_id, r.sport_type_id FROM m JOIN r ON m.x >= r.range_start AND m.x < r.range_end
"""
