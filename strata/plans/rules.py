"""Business rules of the sports model as small column expressions.

The constants below are the federation's published rules; they are stated together here so
the jobs can share them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sports ranked by time (ascending); every other sport is ranked by score (descending).
TIMED_SPORTS = ("cross-country skiing", "alpine skiing", "athletics", "cycling", "orienteering", "biathlon")

# Base membership prices in whole kroner, by membership type; any other type costs OTHER_PRICE.
BASE_PRICES = {"trial": 0, "youth": 550, "adult": 1250, "senior": 850, "family": 2200}
OTHER_PRICE = 1200

# Membership term lengths in days.
TERM_DAYS, TRIAL_DAYS = 365, 30

# Renewal acceptance by the expiring membership's type; any other type uses RENEW_OTHER.
RENEW_RATES = {"adult": 0.80, "youth": 0.80, "senior": 0.74, "trial": 0.62}
RENEW_OTHER = 0.65

# Transfer weights by age: 16-17, 18-35, 36-60, above 60 (under 16 is not eligible).
TRANSFER_WEIGHTS = ((16, 17, 0.3), (18, 35, 2.2), (36, 60, 1.0))
TRANSFER_WEIGHT_OLDER = 0.4

# Stratified sampling factors by age: 28-40 full rate, 20-27 and 41-55 reduced, others never.
STRATA_FACTORS = ((28, 40, 1.0), (20, 27, 0.35), (41, 55, 0.25))

# Participation affinity by age (upper bounds, exclusive), and the locality multipliers.
AFFINITY_BY_AGE = ((13, 0.25), (19, 1.25), (36, 1.10), (56, 0.90))
AFFINITY_OLDER = 0.65
SAME_MUNICIPALITY, SAME_COUNTY = 1.35, 1.12

# Club choice for a new member: accept the municipality tier, then the county tier, with
# these probabilities before falling back to any active club.
TIER1_ACCEPT, TIER2_ACCEPT = 0.80, 0.85

# Season factors: winter sports peak November-March, summer sports May-September.
WINTER_MONTHS = (11, 12, 1, 2, 3)
SUMMER_MONTHS = (5, 6, 7, 8, 9)
WINTER_PEAK, WINTER_OFF = 3.2, 0.55
SUMMER_PEAK, SUMMER_OFF = 3.0, 0.65
ALL_YEAR = 1.15
OUTDOOR_WINTER_PENALTY = 0.8

# Weather labels: heavy rain above this many millimetres of precipitation.
HEAVY_RAIN_MM = 20.0


def age_tier(age: Column, unknown: str = "adult") -> Column:
    """youth under 19, adult under 67, else senior; ``unknown`` when the age is NULL."""
    return (
        F.when(age.isNull(), F.lit(unknown))
        .when(age < 19, F.lit("youth"))
        .when(age < 67, F.lit("adult"))
        .otherwise(F.lit("senior"))
    )


def base_price(kind: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(0).cast("long"))
    for k, v in BASE_PRICES.items():
        expr = expr.when(kind == F.lit(k), F.lit(v).cast("long"))
    return expr.otherwise(F.lit(OTHER_PRICE).cast("long"))


def renew_rate(kind: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(0.0))
    for k, v in RENEW_RATES.items():
        expr = expr.when(kind == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(RENEW_OTHER))


def transfer_weight(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 16), F.lit(None).cast("double"))
    for lo, hi, w in TRANSFER_WEIGHTS:
        expr = expr.when(age.between(lo, hi), F.lit(w))
    return expr.otherwise(F.lit(TRANSFER_WEIGHT_OLDER))


def strata_factor(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(0.0))
    for lo, hi, w in STRATA_FACTORS:
        expr = expr.when(age.between(lo, hi), F.lit(w))
    return expr.otherwise(F.lit(0.0))


def age_affinity(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(AFFINITY_OLDER))
    for hi, w in AFFINITY_BY_AGE:
        expr = expr.when(age < hi, F.lit(w))
    return expr.otherwise(F.lit(AFFINITY_OLDER))


def is_timed(sport_name: Column) -> Column:
    """Whether a sport ranks by time; NULL (unknown sport) is not timed."""
    return F.coalesce(F.lower(F.trim(sport_name, F.lit(" "))).isin(*TIMED_SPORTS), F.lit(False))


def ranking_key(timed: Column, score: Column, time_seconds: Column) -> Column:
    """Ascending sort key: time for timed sports, negated score otherwise; NULL sorts last."""
    return F.when(timed, time_seconds.cast("long")).otherwise(-score.cast("long"))


def season_factor(season: Column, month: Column) -> Column:
    return (
        F.when(season == "winter", F.when(month.isin(*WINTER_MONTHS), F.lit(WINTER_PEAK)).otherwise(F.lit(WINTER_OFF)))
        .when(season == "summer", F.when(month.isin(*SUMMER_MONTHS), F.lit(SUMMER_PEAK)).otherwise(F.lit(SUMMER_OFF)))
        .otherwise(F.lit(ALL_YEAR))
    )


def outdoor_factor(is_outdoor: Column, season: Column, month: Column) -> Column:
    """Outdoor sports outside the winter season lose interest in November-March."""
    not_winter = F.coalesce(season != "winter", F.lit(True))
    return F.when(is_outdoor.isNull(), F.lit(None).cast("double")).when(
        is_outdoor & not_winter & month.isin(*WINTER_MONTHS), F.lit(OUTDOOR_WINTER_PENALTY)
    ).otherwise(F.lit(1.0))


def weather_label(precip: Column, snow: Column) -> Column:
    """clear, snow, heavy_rain or rain, first match; NULL when either reading is missing."""
    return (
        F.when(precip.isNull() | snow.isNull(), F.lit(None).cast("string"))
        .when((precip == 0) & (snow == 0), F.lit("clear"))
        .when(snow > 0, F.lit("snow"))
        .when(precip > HEAVY_RAIN_MM, F.lit("heavy_rain"))
        .otherwise(F.lit("rain"))
    )
