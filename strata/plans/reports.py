"""Federation reports built on the table states: revenue, club rosters and podiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import code
from strata.plans.affiliations import current_affiliation
from strata.plans.catalog import state
from strata.plans.entities import sql_columns
from strata.plans.events import not_cancelled, rank_within, with_sport
from strata.session import new_run_dir
from strata.sources.delivered import state_sql
from strata.sources.export import write_table


def membership_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid kroner per calendar month of payment and membership type, summed exactly.

    Payments count when their current status is paid; refunded ones are left out. Amounts are
    whole kroner, summed as decimals so no total can overflow or round.
    """
    pays = state(spark, source_dir, "membership_payments", columns=["membership_id", "amount_nok", "status", "paid_at"])
    ms = state(spark, source_dir, "memberships", columns=["membership_type"])
    paid = pays.where((code(F.col("status")) == "paid") & F.col("paid_at").isNotNull())
    rows = paid.join(ms.select("membership_id", code(F.col("membership_type")).alias("membership_type")), "membership_id", "left")
    month = F.trunc(F.to_date("paid_at"), "month")
    return rows.groupBy(month.alias("month"), "membership_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount_nok").cast("decimal(38,0)")).alias("revenue_nok"),
    )


def member_overview(spark: SparkSession, source_dir: str, gold_dir: str | None = None) -> DataFrame:
    """One row per member: current club, active membership, what they paid, and the events they entered.

    Written as a gold table that each update replaces. Every source is reduced to one row per member before they are joined.
    """

    def current(table: str, *columns: str) -> DataFrame:
        return state(spark, source_dir, table, columns=list(columns))

    open_rows = current("affiliations", "member_id", "club_id", "start_date", "end_date").where("end_date IS NULL")
    club = open_rows.groupBy("member_id").agg(F.max_by("club_id", F.struct("start_date", "affiliation_id")).alias("club_id"))
    active = current("memberships", "member_id", "membership_type", "status", "end_date").where(code(F.col("status")) == "active")
    term = F.struct(code(F.col("membership_type")).alias("membership_type"), F.col("end_date").alias("membership_end"))
    membership = active.groupBy("member_id").agg(F.max_by(term, F.struct("end_date", "membership_id")).alias("m")).select("member_id", "m.*")
    payments = current("membership_payments", "member_id", "amount_nok", "status").where(code(F.col("status")) == "paid")
    paid = payments.groupBy("member_id").agg(F.sum("amount_nok").alias("paid_nok"))
    events = current("competitions", "start_date", "status").where(not_cancelled(F.col("status"))).drop("status")
    entered = current("participation", "member_id", "competition_id", "status").where(not_cancelled(F.col("status"))).join(events, "competition_id")
    entries = entered.groupBy("member_id").agg(F.count(F.lit(1)).alias("entries"), F.max("start_date").alias("last_event"))

    rows = current("members").select("member_id")
    for part in (club, membership, paid, entries):
        rows = rows.join(part, "member_id", "left")
    rows = rows.fillna(0, ["paid_nok", "entries"]).select("member_id", "club_id", "membership_type", "membership_end", "paid_nok", "entries", "last_event")
    return write_table(rows, f"{gold_dir or new_run_dir(spark, 'gold')}/member_overview")


def fee_arrears(spark: SparkSession, source_dir: str, as_of: str = "2026-12-20") -> DataFrame:
    """Memberships begun before ``as_of`` whose fee nobody has paid, with the last attempt to collect it.

    A refunded fee is not owed again. An expired membership still owes its fee.
    """
    day = F.lit(as_of).cast("date")
    fees = state(spark, source_dir, "memberships", columns=["member_id", "price_nok", "start_date"])
    pays = state(spark, source_dir, "membership_payments", columns=["membership_id", "attempt", "status"])
    status = code(F.col("status"))
    last = F.max_by(F.struct("attempt", status.alias("status")), F.struct("attempt", "payment_id")).alias("last")
    tries = pays.groupBy("membership_id").agg(last, F.coalesce(F.max(status.isin("paid", "refunded")), F.lit(False)).alias("closed"))
    owed = fees.where((F.col("price_nok") > 0) & (F.col("start_date") < day)).join(tries, "membership_id", "left").where("closed IS NULL OR NOT closed")
    return owed.select(
        "membership_id", "member_id", F.col("price_nok").alias("owed_nok"), F.datediff(day, "start_date").alias("days_open"),
        F.col("last.attempt").alias("last_attempt"), F.col("last.status").alias("last_status"),
    )


def renewal_rate(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19") -> DataFrame:
    """Share of the memberships ending in a month that the member renewed on that day or the next, by type."""
    rows = state(spark, source_dir, "memberships", columns=["member_id", "membership_type", "start_date", "end_date"])
    ended = rows.where(F.col("end_date") < F.lit(as_of).cast("date"))
    successors = rows.select(F.col("membership_id").alias("next_id"), F.col("member_id").alias("who"), F.col("start_date").alias("begins"))
    # Two exact dates instead of a range keep this an equality join.
    tries = ended.select("membership_id", "member_id", F.explode(F.array("end_date", F.date_add("end_date", 1))).alias("day"))
    follows = (F.col("member_id") == F.col("who")) & (F.col("day") == F.col("begins")) & (F.col("membership_id") != F.col("next_id"))
    renewed = tries.join(successors, follows, "left_semi").select("membership_id").distinct().withColumn("renewed", F.lit(1))
    kinds = ended.join(renewed, "membership_id", "left").groupBy(
        F.trunc("end_date", "month").alias("month"), code(F.col("membership_type")).alias("membership_type")
    )
    counts = kinds.agg(F.count(F.lit(1)).alias("ended"), F.count("renewed").alias("renewed"))
    return counts.withColumn("renewal_rate", F.col("renewed") / F.col("ended"))


def attendance_by_sport(spark: SparkSession, source_dir: str, as_of: str = "2026-12-20") -> DataFrame:
    """Entries, starts and no-shows per sport and month; an entry without a result is a no-show once results are official."""
    events = state(spark, source_dir, "competitions", columns=["sport_type_id", "status", "start_date", "end_date"])
    entries = state(spark, source_dir, "participation", columns=["competition_id", "status"])
    running = [t.where(~F.coalesce(code(F.col("status")) == "cancelled", F.lit(False))).drop("status") for t in (events, entries)]
    results = state(spark, source_dir, "results", columns=["participation_id"]).select("participation_id").distinct().withColumn("started", F.lit(1))
    official = F.date_add("end_date", 7) < F.lit(as_of).cast("date")
    counts = running[1].join(running[0], "competition_id").join(results, "participation_id", "left").groupBy(
        "sport_type_id", F.trunc("start_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("started").alias("starts"),
        F.count(F.when(F.col("started").isNull() & official, 1)).alias("no_shows"),
    )
    names = state(spark, source_dir, "sport_types", columns=["sport_type_name"]).select("sport_type_id", code(F.col("sport_type_name")).alias("sport_type_name"))
    return counts.join(names, "sport_type_id", "left").select("sport_type_id", "month", "sport_type_name", "entries", "starts", "no_shows")


def club_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members per club (open affiliations) and how many hold an active membership."""
    affs = current_affiliation(state(spark, source_dir, "affiliations", columns=["member_id", "club_id", "start_date", "end_date"]))
    active = state(spark, source_dir, "memberships", columns=["member_id", "status"]).where(code(F.col("status")) == "active")
    active = active.select("member_id").distinct().withColumn("_active", F.lit(1))
    rows = affs.select("member_id", "club_id").join(active, "member_id", "left")
    clubs = state(spark, source_dir, "clubs", columns=["club_name"])
    counts = rows.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("active_members")
    )
    return counts.join(clubs, "club_id", "left").select(
        "club_id", "club_name", "members", "active_members", (F.col("active_members") / F.col("members")).alias("active_share")
    )


def podiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sport and member: podium places (positions 1-3) and wins over all ranked results."""
    res = state(spark, source_dir, "results", columns=["score", "time_seconds"])
    part = state(spark, source_dir, "participation", columns=["competition_id", "member_id"]).select(
        F.col("participation_id").alias("result_id"), "competition_id", "member_id")
    comps = state(spark, source_dir, "competitions", columns=["sport_type_id"])
    sports = state(spark, source_dir, "sport_types", columns=["sport_type_name"])
    ranked = rank_within(with_sport(res.join(part, "result_id", "inner"), comps, sports))
    top = ranked.where(F.col("position") <= 3).join(comps.select("competition_id", "sport_type_id"), "competition_id", "left")
    return top.groupBy("sport_type_id", "member_id").agg(
        F.count(F.lit(1)).alias("podiums"), F.count_if(F.col("position") == 1).alias("wins")
    )


# -- the same reports in SQL, over the delivered tables registered as views ----------------


def _st(table: str, key: str) -> str:
    return state_sql(table, [key], sql_columns(table))


MEMBERSHIP_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month, lower(m.membership_type) AS membership_type,
       COUNT(*) AS payments, CAST(SUM(CAST(p.amount_nok AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS revenue_nok
FROM {_st("membership_payments", "payment_id")} p
LEFT JOIN {_st("memberships", "membership_id")} m ON p.membership_id = m.membership_id
WHERE lower(p.status) = 'paid' AND p.paid_at IS NOT NULL
GROUP BY 1, 2
"""

CLUB_ROSTERS_SQL = f"""
WITH o AS (SELECT member_id, club_id FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY start_date DESC NULLS LAST, affiliation_id DESC) AS rn
             FROM {_st("affiliations", "affiliation_id")} a WHERE end_date IS NULL) WHERE rn = 1),
act AS (SELECT DISTINCT member_id FROM {_st("memberships", "membership_id")} s WHERE lower(status) = 'active'),
c AS (SELECT o.club_id, COUNT(*) AS members, COUNT(act.member_id) AS active_members
      FROM o LEFT JOIN act ON o.member_id = act.member_id GROUP BY 1)
SELECT c.club_id, cl.club_name, c.members, c.active_members, c.active_members / c.members AS active_share
FROM c LEFT JOIN {_st("clubs", "club_id")} cl ON c.club_id = cl.club_id
"""

PODIUMS_SQL = f"""
WITH r AS (
  SELECT r.result_id, p.member_id, c.sport_type_id,
         ROW_NUMBER() OVER (PARTITION BY p.competition_id ORDER BY
           CASE WHEN COALESCE(lower(trim(s.sport_type_name, ' ')) IN ('cross-country skiing', 'alpine skiing', 'athletics',
                'cycling', 'orienteering', 'biathlon'), FALSE) THEN CAST(r.time_seconds AS BIGINT) ELSE -CAST(r.score AS BIGINT) END
           ASC NULLS LAST, r.result_id) AS position
  FROM {_st("results", "result_id")} r
  JOIN {_st("participation", "participation_id")} p ON r.result_id = p.participation_id
  LEFT JOIN {_st("competitions", "competition_id")} c ON p.competition_id = c.competition_id
  LEFT JOIN {_st("sport_types", "sport_type_id")} s ON c.sport_type_id = s.sport_type_id)
SELECT sport_type_id, member_id, COUNT(*) AS podiums, COUNT(*) FILTER (WHERE position = 1) AS wins
FROM r WHERE position <= 3 GROUP BY 1, 2
"""

FEE_ARREARS_SQL = f"""
WITH s AS {state_sql("memberships", ["membership_id"], sql_columns("memberships"))},
p AS {state_sql("membership_payments", ["payment_id"], sql_columns("membership_payments"))},
l AS (SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY membership_id ORDER BY attempt DESC NULLS LAST, payment_id DESC) = 1)
SELECT s.membership_id, s.member_id, s.price_nok AS owed_nok, CAST(DATE '2026-12-20' - s.start_date AS INTEGER) AS days_open,
       l.attempt AS last_attempt, lower(l.status) AS last_status
FROM s LEFT JOIN l ON l.membership_id = s.membership_id
WHERE s.price_nok > 0 AND s.start_date < DATE '2026-12-20'
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.membership_id = s.membership_id AND lower(p.status) IN ('paid', 'refunded'))
"""

MEMBER_OVERVIEW_SQL = f"""
WITH m AS {state_sql("members", ["member_id"], sql_columns("members"))},
a AS (SELECT * FROM {state_sql("affiliations", ["affiliation_id"], sql_columns("affiliations"))} x WHERE end_date IS NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY start_date DESC NULLS LAST, affiliation_id DESC NULLS LAST) = 1),
s AS (SELECT * FROM {state_sql("memberships", ["membership_id"], sql_columns("memberships"))} x WHERE lower(status) = 'active'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY end_date DESC NULLS LAST, membership_id DESC NULLS LAST) = 1),
p AS (SELECT member_id, CAST(SUM(amount_nok) AS BIGINT) AS paid_nok
      FROM {state_sql("membership_payments", ["payment_id"], sql_columns("membership_payments"))} x WHERE lower(status) = 'paid' GROUP BY member_id),
e AS (SELECT r.member_id, COUNT(*) AS entries, MAX(c.start_date) AS last_event
      FROM {state_sql("participation", ["participation_id"], sql_columns("participation"))} r
      JOIN {state_sql("competitions", ["competition_id"], sql_columns("competitions"))} c ON c.competition_id = r.competition_id
      WHERE COALESCE(lower(r.status), '') <> 'cancelled' AND COALESCE(lower(c.status), '') <> 'cancelled' GROUP BY r.member_id)
SELECT m.member_id, a.club_id, lower(s.membership_type) AS membership_type, s.end_date AS membership_end, COALESCE(p.paid_nok, 0) AS paid_nok,
       COALESCE(e.entries, 0) AS entries, e.last_event
FROM m LEFT JOIN a ON a.member_id = m.member_id LEFT JOIN s ON s.member_id = m.member_id LEFT JOIN p ON p.member_id = m.member_id
LEFT JOIN e ON e.member_id = m.member_id
"""

RENEWAL_RATE_SQL = f"""
WITH s AS {state_sql("memberships", ["membership_id"], sql_columns("memberships"))},
ended AS (SELECT s.*, EXISTS (SELECT 1 FROM s n WHERE n.member_id = s.member_id AND n.membership_id <> s.membership_id
                              AND n.start_date IN (s.end_date, s.end_date + 1)) AS again
          FROM s WHERE end_date < DATE '2026-12-19')
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, lower(membership_type) AS membership_type, COUNT(*) AS ended,
       COUNT(*) FILTER (WHERE again) AS renewed, CAST(COUNT(*) FILTER (WHERE again) AS DOUBLE) / COUNT(*) AS renewal_rate
FROM ended GROUP BY 1, 2
"""
