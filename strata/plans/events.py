"""Competitions, entries, waiting lists and results as set-based jobs.

Per-competition orderings (admission, promotion, ranking, exact samples) use the balanced
numbering of :mod:`strata.operators.numbering`, because one mass-start race can hold a
large share of all entries. Counts per competition are partial aggregates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import noon, parse_date
from strata.functions.draws import draw
from strata.functions.draws import draw_sql as _draw_sql
from strata.functions.text import code
from strata.operators.changes import replace_rows
from strata.operators.numbering import number_rows
from strata.plans.catalog import state
from strata.plans.entities import sql_columns
from strata.plans.rules import TIMED_SPORTS, is_timed, ranking_key
from strata.sources.delivered import state_sql

SPORT_COLUMNS = ["sport_type_id", "sport_type_name", "sport_mode", "season_peak", "is_outdoor"]


def _day(as_of) -> _dt.date:
    return parse_date(as_of)


def not_cancelled(status) -> F.Column:
    """True unless the status, trimmed and lower-cased, is cancelled (NULL counts as not)."""
    return ~F.coalesce(code(status) == "cancelled", F.lit(False))


# -- events -----------------------------------------------------------------------------


def upcoming(competitions: DataFrame, sports: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Scheduled events starting in ``[as_of, as_of + days]`` with their sport's attributes.

    The sport dimension has a fixed, small number of rows, so it is broadcast.
    """
    d = _day(as_of)
    ev = competitions.where(
        (code(F.col("status")) == "scheduled")
        & F.col("start_date").between(F.lit(d), F.lit(d + _dt.timedelta(days=days)))
    )
    sp = sports.select(*SPORT_COLUMNS).withColumnRenamed("is_outdoor", "sport_is_outdoor")
    return ev.join(F.broadcast(sp), "sport_type_id", "left").select(
        "competition_id", "start_date", "capacity", "sport_type_id", "sport_type_name", "sport_mode", "season_peak", "sport_is_outdoor"
    )


def upcoming_events(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    comps = state(spark, source_dir, "competitions", before=as_of, columns=["status", "start_date", "capacity", "sport_type_id"])
    sports = state(spark, source_dir, "sport_types", before=as_of, columns=SPORT_COLUMNS)
    return upcoming(comps, sports, as_of)


def entry_counts(entries: DataFrame, waitlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Non-cancelled entries and waiting rows per competition (partial aggregates)."""
    e = entries.where(not_cancelled(F.col("status"))).groupBy("competition_id").agg(F.count(F.lit(1)).alias("entries"))
    w = waitlist.where(code(F.col("status")) == "waiting").groupBy("competition_id").agg(F.count(F.lit(1)).alias("waiting"))
    return e, w


def free_places(events: DataFrame, entries: DataFrame, waitlist: DataFrame) -> DataFrame:
    """Capacity minus non-cancelled entries and the waiting count; positive values only."""
    e, w = entry_counts(entries, waitlist)
    out = (
        events.select("competition_id", "capacity")
        .join(e, "competition_id", "left")
        .join(w, "competition_id", "left")
        .fillna(0, ["entries", "waiting"])
        .withColumn("free_places", F.col("capacity") - F.col("entries"))
    )
    return out.where((F.col("free_places") > 0) & (F.col("waiting") > 0)).select(
        "competition_id", "capacity", F.col("entries").cast("long"), F.col("waiting").cast("long"), F.col("free_places").cast("long")
    )


def _event_states(spark, source_dir, as_of):
    comps = state(spark, source_dir, "competitions", before=as_of)
    sports = state(spark, source_dir, "sport_types", before=as_of)
    entries = state(spark, source_dir, "participation", before=as_of)
    waitlist = state(spark, source_dir, "competition_waitlist", before=as_of)
    return comps, sports, entries, waitlist


def _count_states(spark, source_dir, as_of):
    """States projected to what the free-place count reads."""
    comps = state(spark, source_dir, "competitions", before=as_of, columns=["status", "start_date", "capacity", "sport_type_id"])
    sports = state(spark, source_dir, "sport_types", before=as_of, columns=SPORT_COLUMNS)
    entries = state(spark, source_dir, "participation", before=as_of, columns=["competition_id", "status"])
    waitlist = state(spark, source_dir, "competition_waitlist", before=as_of, columns=["competition_id", "status", "added_at"])
    return comps, sports, entries, waitlist


def free_capacity(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    comps, sports, entries, waitlist = _count_states(spark, source_dir, as_of)
    return free_places(upcoming(comps, sports, as_of), entries, waitlist)


def waiting_to_promote(waitlist: DataFrame, free: DataFrame) -> DataFrame:
    """Per competition, the ``free_places`` earliest waiting rows, ranked 1..k."""
    cand = waitlist.where(code(F.col("status")) == "waiting").join(
        free.select("competition_id", F.col("free_places").alias("_k")), "competition_id", "inner"
    )
    ranked = number_rows(cand, ["competition_id"], [F.col("added_at").asc_nulls_last(), F.col("waitlist_id")], "rank")
    return ranked.where(F.col("rank") <= F.col("_k")).drop("_k")


def top_k_variable(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    comps, sports, entries, waitlist = _count_states(spark, source_dir, as_of)
    free = free_places(upcoming(comps, sports, as_of), entries, waitlist)
    return waiting_to_promote(waitlist, free).select("competition_id", "waitlist_id", "rank")


def promotions(chosen: DataFrame, after_id: int, as_of) -> DataFrame:
    """New entries for chosen waiting rows, ids consecutive after ``after_id`` in (competition, rank) order."""
    numbered = number_rows(chosen, [], ["competition_id", "rank"], "_n")
    base = F.lit(after_id).cast("long")
    stamp = noon(as_of)
    return numbered.select(
        "waitlist_id",
        (base + F.col("_n")).cast("long").alias("participation_id"),
        "competition_id",
        "member_id",
        "club_id",
        stamp.alias("registered_at"),
        F.lit("registered").alias("status"),
        F.lit("waitlist_promo").alias("source"),
        F.lit(None).cast("int").alias("bib_number"),
    )


def max_id_before(spark: SparkSession, source_dir: str, table: str, column: str, as_of) -> int:
    """The largest id delivered before ``as_of`` (0 when none): one aggregated value."""
    from strata.plans.catalog import delivered

    rows = delivered(spark, source_dir, table, before=as_of)
    return int(rows.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias("max_id")).first()["max_id"])


def promote_waitlist(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    comps, sports, entries, waitlist = _event_states(spark, source_dir, as_of)
    chosen = waiting_to_promote(waitlist, free_places(upcoming(comps, sports, as_of), entries, waitlist))
    return promotions(chosen, max_id_before(spark, source_dir, "participation", "participation_id", as_of), as_of)


def cancellations(entries: DataFrame, events: DataFrame, as_of, rate: float = 0.005, cap: int = 50000, within_days: int = 7) -> DataFrame:
    """A share of registrations for events at most ``within_days`` away become cancelled.

    Candidates are ordered by a keyed draw and capped; the first ``floor(kept * rate)`` of
    them cancel. The cap bounds the rows the final numbering sees.
    """
    d = _day(as_of)
    near = events.where(F.col("start_date") <= F.lit(d + _dt.timedelta(days=within_days))).select("competition_id")
    cand = entries.where(code(F.col("status")) == "registered").join(near, "competition_id", "left_semi")
    u = draw("cancel", F.col("participation_id"))
    kept = cand.withColumn("_u", u).orderBy("_u", "participation_id").limit(cap)
    w = Window.orderBy("_u", "participation_id")
    kept = kept.withColumns({"_rn": F.row_number().over(w), "_kept": F.count(F.lit(1)).over(Window.partitionBy())})
    chosen = kept.where(F.col("_rn") <= F.floor(F.col("_kept") * F.lit(rate))).drop("_u", "_rn", "_kept")
    return chosen.withColumns({"status": F.lit("cancelled"), "status_updated_at": noon(as_of)})


def cancel_registrations(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", rate: float = 0.005, cap: int = 50000) -> DataFrame:
    comps, sports, entries, _ = _event_states(spark, source_dir, as_of)
    out = cancellations(entries, upcoming(comps, sports, as_of), as_of, rate, cap)
    return out.select("participation_id", "competition_id", "member_id", "status", "status_updated_at")


def event_inputs(spark: SparkSession, source_dir: str, as_of: str) -> dict[str, DataFrame]:
    """The states the entry and result jobs start from (drops before ``as_of``)."""
    names = ("competitions", "sport_types", "participation", "competition_waitlist", "results")
    return {n: state(spark, source_dir, n, before=as_of) for n in names}


def waitlist_day(inputs: dict[str, DataFrame], as_of: str, keep: Callable[[DataFrame, str], DataFrame], reserve: Callable[[int], int]):
    """Cancellations, then promotions into the freed places.

    ``keep`` writes a step's rows under a name and reads them back, so that each step runs once. ``reserve`` gives the id
    before those of that many new entries. Returns ``(entries, waitlist, changes, promoted, cancelled, promoted waitlist rows)``.
    """
    comps, sports = inputs["competitions"], inputs["sport_types"]
    entries, waitlist = inputs["participation"], inputs["competition_waitlist"]
    events = upcoming(comps, sports, as_of)
    cancelled = keep(cancellations(entries, events, as_of), "cancelled")
    entries1 = replace_rows(entries, cancelled.select(*entries.columns), ["participation_id"])
    chosen = keep(waiting_to_promote(waitlist, free_places(events, entries1, waitlist)), "chosen")
    promoted = keep(promotions(chosen, reserve(chosen.count()), as_of), "promoted")
    new_entries = promoted.withColumn("status_updated_at", F.col("registered_at")).select(*entries.columns)
    entries2 = replace_rows(entries1, new_entries, ["participation_id"])
    wl_changed = waitlist.join(promoted.select("waitlist_id", F.col("participation_id").alias("_pid")), "waitlist_id", "inner")
    wl_changed = wl_changed.withColumns(
        {"status": F.lit("promoted"), "promoted_participation_id": F.col("_pid"), "updated_at": noon(as_of)}
    ).drop("_pid")
    waitlist2 = replace_rows(waitlist, wl_changed.select(*waitlist.columns), ["waitlist_id"])
    changes = (
        cancelled.select(
            F.lit("participation").alias("entity"), F.col("participation_id").alias("id"), "competition_id", "member_id", "status",
            F.lit(None).cast("long").alias("linked_id"),
        )
        .unionByName(promoted.select(
            F.lit("participation").alias("entity"), F.col("participation_id").alias("id"), "competition_id", "member_id", "status",
            F.col("waitlist_id").alias("linked_id"),
        ))
        .unionByName(wl_changed.select(
            F.lit("competition_waitlist").alias("entity"), F.col("waitlist_id").alias("id"), "competition_id", "member_id", "status",
            F.col("promoted_participation_id").alias("linked_id"),
        ))
    )
    return entries2, waitlist2, changes, promoted, cancelled, wl_changed


def calendar(competitions: DataFrame, as_of) -> DataFrame:
    """Status cancelled / completed / scheduled and a deadline never before creation."""
    d = _day(as_of)
    status = (
        F.when(code(F.col("status")) == "cancelled", F.lit("cancelled"))
        .when(F.col("end_date") < F.lit(d), F.lit("completed"))
        .otherwise(F.lit("scheduled"))
    )
    created = F.to_date(F.col("created_at"))
    return competitions.select(
        "competition_id", status.alias("status"), F.greatest(F.col("registration_deadline"), created).alias("registration_deadline")
    )


def event_calendar(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19") -> DataFrame:
    cols = ["status", "end_date", "registration_deadline", "created_at"]
    return calendar(state(spark, source_dir, "competitions", through=as_of, columns=cols), as_of)


# -- admission and counts -------------------------------------------------------------------


def capacity_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per competition, the first ``capacity`` applicants enter and the rest wait."""
    entries = state(spark, source_dir, "participation", columns=["competition_id", "registered_at", "member_id"])
    waitlist = state(spark, source_dir, "competition_waitlist", columns=["competition_id", "added_at", "member_id"])
    comps = state(spark, source_dir, "competitions", columns=["status", "capacity"]).where(not_cancelled(F.col("status"))).select("competition_id", "capacity")
    applicants = entries.select(
        "competition_id", F.col("registered_at").alias("_t"), F.lit("entry").alias("kind"),
        F.col("participation_id").alias("applicant_id"), "member_id",
    ).unionByName(waitlist.select(
        "competition_id", F.col("added_at").alias("_t"), F.lit("waitlist").alias("kind"),
        F.col("waitlist_id").alias("applicant_id"), "member_id",
    ))
    applicants = applicants.join(comps, "competition_id", "inner")
    ranked = number_rows(applicants, ["competition_id"], [F.col("_t").asc_nulls_last(), F.col("kind"), F.col("applicant_id")], "rank")
    outcome = F.when(F.col("capacity").isNull() | (F.col("rank") <= F.col("capacity")), F.lit("entered")).otherwise(F.lit("waiting"))
    return ranked.select("competition_id", "kind", "applicant_id", "member_id", "rank", outcome.alias("outcome"))


def status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-cancelled entries and waiting rows per current competition, 0 when none."""
    comps = state(spark, source_dir, "competitions", columns=[]).select("competition_id")
    e, w = entry_counts(
        state(spark, source_dir, "participation", columns=["competition_id", "status"]),
        state(spark, source_dir, "competition_waitlist", columns=["competition_id", "status"]),
    )
    return (
        comps.join(e, "competition_id", "left").join(w, "competition_id", "left").fillna(0, ["entries", "waiting"])
        .select("competition_id", F.col("entries").cast("long"), F.col("waiting").cast("long"))
    )


def sample_exact(spark: SparkSession, source_dir: str, rate: float = 0.1) -> DataFrame:
    """Exactly ``max(1, floor(c * rate))`` registered entries per competition by keyed draw."""
    entries = state(spark, source_dir, "participation", columns=["competition_id", "status"]).where(code(F.col("status")) == "registered")
    counts = entries.groupBy("competition_id").agg(F.count(F.lit(1)).alias("_c"))
    ranked = number_rows(
        entries.select("competition_id", "participation_id").withColumn("_u", draw("exact", F.col("participation_id"))),
        ["competition_id"], ["_u", "participation_id"], "_rn",
    )
    n = F.greatest(F.lit(1), F.floor(F.col("_c") * F.lit(rate)))
    return ranked.join(counts, "competition_id").where(F.col("_rn") <= n).select("competition_id", "participation_id")


# -- results ---------------------------------------------------------------------------------


def with_sport(rows: DataFrame, comps: DataFrame, sports: DataFrame) -> DataFrame:
    """Add ``timed`` for rows carrying ``competition_id`` (an unknown sport is not timed)."""
    sp = F.broadcast(sports.select("sport_type_id", "sport_type_name"))
    c = comps.select("competition_id", "sport_type_id").join(sp, "sport_type_id", "left")
    return rows.join(c.select("competition_id", "sport_type_name"), "competition_id", "left").withColumn(
        "timed", is_timed(F.col("sport_type_name"))
    ).drop("sport_type_name")


def rank_within(rows: DataFrame) -> DataFrame:
    """Positions 1..n per competition: time ascending for timed sports, else score descending."""
    keyed = rows.withColumn("_key", ranking_key(F.col("timed"), F.col("score"), F.col("time_seconds")))
    ranked = number_rows(keyed, ["competition_id"], [F.col("_key").asc_nulls_last(), F.col("result_id")], "position")
    return ranked.drop("_key").withColumn("position", F.col("position").cast("int"))


def rank_results(spark: SparkSession, source_dir: str) -> DataFrame:
    res = state(spark, source_dir, "results", columns=["score", "time_seconds"])
    part = state(spark, source_dir, "participation", columns=["competition_id"]).select(
        F.col("participation_id").alias("result_id"), "competition_id")
    rows = res.join(part, "result_id", "inner")
    rows = with_sport(rows, state(spark, source_dir, "competitions", columns=["sport_type_id"]),
                      state(spark, source_dir, "sport_types", columns=["sport_type_name"]))
    return rank_within(rows).select("result_id", "competition_id", "position")


def pending(comps: DataFrame, entries: DataFrame, results: DataFrame, as_of, lo: int = 1, hi: int = 3) -> DataFrame:
    """Entries of events that ended ``lo``-``hi`` days before ``as_of`` with no result yet."""
    d = _day(as_of)
    ev = comps.where(
        not_cancelled(F.col("status"))
        & F.col("end_date").between(F.lit(d - _dt.timedelta(days=hi)), F.lit(d - _dt.timedelta(days=lo)))
    ).select("competition_id", "end_date")
    e = entries.where(code(F.col("status")).isin("checked_in", "registered")).join(ev, "competition_id", "inner")
    return e.join(results.select(F.col("result_id").alias("participation_id")), "participation_id", "left_anti")


def lookback_pending(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14") -> DataFrame:
    comps = state(spark, source_dir, "competitions", before=as_of, columns=["status", "end_date"])
    entries = state(spark, source_dir, "participation", before=as_of, columns=["competition_id", "member_id", "status"])
    results = state(spark, source_dir, "results", before=as_of, columns=[])
    return pending(comps, entries, results, as_of).select("participation_id", "competition_id", "member_id", "status", "end_date")


def publish(comps, sports, entries, results, as_of) -> DataFrame:
    """Stand-in scores for pending entries, ranked per competition; official after 7 days."""
    d = _day(as_of)
    p = pending(comps, entries, results, as_of)
    pid = F.col("participation_id")
    starters = p.where(draw("start", pid) < 0.85)
    starters = with_sport(starters, comps, sports)
    starters = starters.withColumns(
        {
            "result_id": pid,
            "time_seconds": F.when(F.col("timed"), (F.lit(600) + F.floor(F.lit(6600) * draw("time", pid))).cast("int")),
            "score": F.when(~F.col("timed"), F.floor(F.lit(16) * draw("score", pid)).cast("int")),
            "is_official": F.datediff(F.lit(d), F.col("end_date")) > 7,
        }
    )
    return rank_within(starters)


def publish_results(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14") -> DataFrame:
    comps = state(spark, source_dir, "competitions", before=as_of, columns=["status", "end_date", "sport_type_id"])
    sports = state(spark, source_dir, "sport_types", before=as_of, columns=["sport_type_name"])
    entries = state(spark, source_dir, "participation", before=as_of, columns=["competition_id", "status"])
    results = state(spark, source_dir, "results", before=as_of, columns=[])
    return publish(comps, sports, entries, results, as_of).select(
        "result_id", "participation_id", "competition_id", "position", "score", "time_seconds", "is_official"
    )


def corrections(results_with_comp: DataFrame) -> DataFrame:
    """Corrected score or time per result (``corrected`` flag); floors 0 and 1, NULL stays NULL."""
    rid = F.col("result_id")
    hit = draw("correct", rid) < 0.02
    score = F.when(hit & F.col("score").isNotNull(), F.greatest(F.lit(0), F.col("score") + F.floor(F.lit(5) * draw("dscore", rid)).cast("int") - 2)).otherwise(F.col("score"))
    time = F.when(hit & F.col("time_seconds").isNotNull(), F.greatest(F.lit(1), F.col("time_seconds") + F.floor(F.lit(181) * draw("dtime", rid)).cast("int") - 90)).otherwise(F.col("time_seconds"))
    return results_with_comp.withColumns({"score": score.cast("int"), "time_seconds": time.cast("int"), "corrected": hit})


def correct(results_with_comp: DataFrame) -> DataFrame:
    """Every result of a competition with a correction, re-ranked on the corrected values."""
    fixed = corrections(results_with_comp)
    touched = fixed.where("corrected").select("competition_id").distinct()
    return rank_within(fixed.join(touched, "competition_id", "left_semi"))


def correct_results(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    res = state(spark, source_dir, "results", before=as_of, columns=["score", "time_seconds"])
    part = state(spark, source_dir, "participation", before=as_of, columns=["competition_id"]).select(
        F.col("participation_id").alias("result_id"), "competition_id")
    rows = with_sport(res.join(part, "result_id", "inner"), state(spark, source_dir, "competitions", before=as_of, columns=["sport_type_id"]),
                      state(spark, source_dir, "sport_types", before=as_of, columns=["sport_type_name"]))
    return correct(rows).select("result_id", "competition_id", "score", "time_seconds", "position", "corrected")


def results_day(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14", inputs=None):
    """Publish, then correct on the state including the new rows: ``(state, changes)``."""
    inputs = inputs or event_inputs(spark, source_dir, as_of)
    comps, sports, entries, results = (inputs[n] for n in ("competitions", "sport_types", "participation", "results"))
    published = publish(comps, sports, entries, results, as_of)
    stamp = noon(as_of)
    new_rows = published.withColumns({"notes": F.lit(None).cast("string"), "recorded_at": stamp, "corrected_at": F.lit(None).cast("timestamp")})
    s1 = replace_rows(results, new_rows.select(*results.columns), ["result_id"])
    part = entries.select(F.col("participation_id").alias("result_id"), "competition_id")
    fixed = correct(with_sport(s1.join(part, "result_id", "inner"), comps, sports))
    changed_fix = fixed.withColumn("corrected_at", F.when(F.col("corrected"), stamp).otherwise(F.col("corrected_at")))
    s2 = replace_rows(s1, changed_fix.where("corrected").select(*results.columns), ["result_id"])
    new_ids = published.select("result_id")
    pub_out = published.select("result_id", "competition_id", "position", "score", "time_seconds", "is_official").alias("p")
    fix_out = fixed.select("result_id", "competition_id", "position", "score", "time_seconds", "is_official", "corrected")
    # published rows take their corrected values and positions
    pub_final = pub_out.join(
        fix_out.select("result_id", F.col("position").alias("_fp"), F.col("score").alias("_fs"), F.col("time_seconds").alias("_ft")),
        "result_id", "left",
    ).select(
        "result_id", "competition_id",
        F.coalesce("_fp", "position").alias("position"),
        F.when(F.col("_fp").isNotNull(), F.col("_fs")).otherwise(F.col("score")).alias("score"),
        F.when(F.col("_fp").isNotNull(), F.col("_ft")).otherwise(F.col("time_seconds")).alias("time_seconds"),
        "is_official", F.lit("published").alias("change"),
    )
    corrected_out = fix_out.where("corrected").join(new_ids, "result_id", "left_anti").drop("corrected").withColumn("change", F.lit("corrected"))
    changes = pub_final.unionByName(corrected_out.select(*pub_final.columns))
    return s2, changes


def results_daily_changes(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14") -> DataFrame:
    return results_day(spark, source_dir, as_of)[1]


# -- the same queries in SQL, over the delivered tables registered as views ----------------


def _st(table: str, key: str, **kw) -> str:
    return state_sql(table, [key], sql_columns(table), **kw)


_TIMED_SQL = "COALESCE(lower(trim(s.sport_type_name, ' ')) IN (" + ", ".join(f"'{t}'" for t in TIMED_SPORTS) + "), FALSE)"
_NOT_CANCELLED_SQL = "NOT COALESCE(lower({c}) = 'cancelled', FALSE)"

_UPCOMING_1210 = f"""
SELECT c.competition_id, c.start_date, c.capacity, c.sport_type_id, s.sport_type_name, s.sport_mode, s.season_peak,
       s.is_outdoor AS sport_is_outdoor
FROM {_st("competitions", "competition_id", before="2026-12-10")} c
LEFT JOIN {_st("sport_types", "sport_type_id", before="2026-12-10")} s ON c.sport_type_id = s.sport_type_id
WHERE lower(c.status) = 'scheduled' AND c.start_date BETWEEN DATE '2026-12-10' AND DATE '2026-12-24'
"""

UPCOMING_EVENTS_SQL = _UPCOMING_1210

FREE_CAPACITY_SQL = f"""
WITH ev AS ({_UPCOMING_1210}),
e AS (SELECT competition_id, COUNT(*) AS n FROM {_st("participation", "participation_id", before="2026-12-10")} p
      WHERE {_NOT_CANCELLED_SQL.format(c="status")} GROUP BY 1),
w AS (SELECT competition_id, COUNT(*) AS n FROM {_st("competition_waitlist", "waitlist_id", before="2026-12-10")} q
      WHERE lower(status) = 'waiting' GROUP BY 1)
SELECT ev.competition_id, ev.capacity, COALESCE(e.n, 0) AS entries, COALESCE(w.n, 0) AS waiting,
       ev.capacity - COALESCE(e.n, 0) AS free_places
FROM ev LEFT JOIN e USING (competition_id) LEFT JOIN w USING (competition_id)
WHERE ev.capacity - COALESCE(e.n, 0) > 0 AND COALESCE(w.n, 0) > 0
"""

TOP_K_VARIABLE_SQL = f"""
WITH free AS ({FREE_CAPACITY_SQL}),
ranked AS (
  SELECT q.competition_id, q.waitlist_id, f.free_places,
         ROW_NUMBER() OVER (PARTITION BY q.competition_id ORDER BY q.added_at ASC NULLS LAST, q.waitlist_id) AS rank
  FROM {_st("competition_waitlist", "waitlist_id", before="2026-12-10")} q JOIN free f ON q.competition_id = f.competition_id
  WHERE lower(q.status) = 'waiting')
SELECT competition_id, waitlist_id, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= free_places
"""

STATUS_COUNTS_SQL = f"""
WITH e AS (SELECT competition_id, COUNT(*) AS n FROM {_st("participation", "participation_id")} p
           WHERE {_NOT_CANCELLED_SQL.format(c="status")} GROUP BY 1),
w AS (SELECT competition_id, COUNT(*) AS n FROM {_st("competition_waitlist", "waitlist_id")} q
      WHERE lower(status) = 'waiting' GROUP BY 1)
SELECT c.competition_id, COALESCE(e.n, 0) AS entries, COALESCE(w.n, 0) AS waiting
FROM {_st("competitions", "competition_id")} c LEFT JOIN e USING (competition_id) LEFT JOIN w USING (competition_id)
"""

LOOKBACK_PENDING_SQL = f"""
SELECT p.participation_id, p.competition_id, p.member_id, p.status, c.end_date
FROM {_st("participation", "participation_id", before="2026-12-14")} p
JOIN {_st("competitions", "competition_id", before="2026-12-14")} c ON p.competition_id = c.competition_id
WHERE {_NOT_CANCELLED_SQL.format(c="c.status")}
  AND c.end_date BETWEEN DATE '2026-12-11' AND DATE '2026-12-13'
  AND lower(p.status) IN ('checked_in', 'registered')
  AND p.participation_id NOT IN (SELECT result_id FROM {_st("results", "result_id", before="2026-12-14")} r WHERE result_id IS NOT NULL)
"""

EVENT_CALENDAR_SQL = f"""
SELECT competition_id,
       CASE WHEN lower(status) = 'cancelled' THEN 'cancelled' WHEN end_date < DATE '2026-12-19' THEN 'completed'
            ELSE 'scheduled' END AS status,
       CASE WHEN registration_deadline IS NULL THEN CAST(created_at AS DATE)
            WHEN created_at IS NULL THEN registration_deadline
            ELSE greatest(registration_deadline, CAST(created_at AS DATE)) END AS registration_deadline
FROM {_st("competitions", "competition_id", through="2026-12-19")} c
"""

RANK_RESULTS_SQL = f"""
SELECT r.result_id, p.competition_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.competition_id
            ORDER BY CASE WHEN {_TIMED_SQL} THEN CAST(r.time_seconds AS BIGINT) ELSE -CAST(r.score AS BIGINT) END ASC NULLS LAST,
                     r.result_id) AS INTEGER) AS position
FROM {_st("results", "result_id")} r
JOIN {_st("participation", "participation_id")} p ON r.result_id = p.participation_id
LEFT JOIN {_st("competitions", "competition_id")} c ON p.competition_id = c.competition_id
LEFT JOIN {_st("sport_types", "sport_type_id")} s ON c.sport_type_id = s.sport_type_id
"""

CAPACITY_SPLIT_SQL = f"""
WITH comps AS (SELECT competition_id, capacity FROM {_st("competitions", "competition_id")} c
               WHERE {_NOT_CANCELLED_SQL.format(c="status")}),
app AS (
  SELECT competition_id, registered_at AS t, 'entry' AS kind, participation_id AS applicant_id, member_id
  FROM {_st("participation", "participation_id")} p
  UNION ALL
  SELECT competition_id, added_at, 'waitlist', waitlist_id, member_id FROM {_st("competition_waitlist", "waitlist_id")} q),
ranked AS (
  SELECT a.*, c.capacity,
         ROW_NUMBER() OVER (PARTITION BY a.competition_id ORDER BY a.t ASC NULLS LAST, a.kind, a.applicant_id) AS rank
  FROM app a JOIN comps c ON a.competition_id = c.competition_id)
SELECT competition_id, kind, applicant_id, member_id, CAST(rank AS BIGINT) AS rank,
       CASE WHEN capacity IS NULL OR rank <= capacity THEN 'entered' ELSE 'waiting' END AS outcome
FROM ranked
"""

SAMPLE_EXACT_SQL = f"""
WITH reg AS (SELECT competition_id, participation_id, {_draw_sql("exact", "participation_id")} AS u
             FROM {_st("participation", "participation_id")} p WHERE lower(status) = 'registered'),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY competition_id ORDER BY u, participation_id) AS rn,
                  COUNT(*) OVER (PARTITION BY competition_id) AS c FROM reg)
SELECT competition_id, participation_id FROM ranked WHERE rn <= greatest(1, floor(c * 0.1))
"""

CANCEL_REGISTRATIONS_SQL = f"""
WITH ev AS ({_UPCOMING_1210}),
cand AS (SELECT p.*, {_draw_sql("cancel", "p.participation_id")} AS u
         FROM {_st("participation", "participation_id", before="2026-12-10")} p
         WHERE lower(p.status) = 'registered'
           AND p.competition_id IN (SELECT competition_id FROM ev WHERE start_date <= DATE '2026-12-17')),
kept AS (SELECT * FROM cand ORDER BY u, participation_id LIMIT 50000),
numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY u, participation_id) AS rn, COUNT(*) OVER () AS n FROM kept)
SELECT participation_id, competition_id, member_id, 'cancelled' AS status, TIMESTAMP '2026-12-10 12:00:00' AS status_updated_at
FROM numbered WHERE rn <= floor(n * 0.005)
"""

_PENDING_1214 = f"""
SELECT p.participation_id, p.competition_id, p.member_id, p.status, c.end_date, c.sport_type_id
FROM {_st("participation", "participation_id", before="2026-12-14")} p
JOIN {_st("competitions", "competition_id", before="2026-12-14")} c ON p.competition_id = c.competition_id
WHERE {_NOT_CANCELLED_SQL.format(c="c.status")}
  AND c.end_date BETWEEN DATE '2026-12-11' AND DATE '2026-12-13'
  AND lower(p.status) IN ('checked_in', 'registered')
  AND NOT EXISTS (SELECT 1 FROM {_st("results", "result_id", before="2026-12-14")} r WHERE r.result_id = p.participation_id)
"""

PUBLISH_RESULTS_SQL = f"""
WITH starters AS (
  SELECT e.*, {_TIMED_SQL} AS timed FROM ({_PENDING_1214}) e
  LEFT JOIN {_st("sport_types", "sport_type_id", before="2026-12-14")} s ON e.sport_type_id = s.sport_type_id
  WHERE {_draw_sql("start", "e.participation_id")} < 0.85),
scored AS (
  SELECT participation_id, competition_id, end_date,
         CASE WHEN NOT timed THEN CAST(floor(16 * {_draw_sql("score", "participation_id")}) AS INTEGER) END AS score,
         CASE WHEN timed THEN CAST(600 + floor(6600 * {_draw_sql("time", "participation_id")}) AS INTEGER) END AS time_seconds,
         timed FROM starters)
SELECT participation_id AS result_id, participation_id, competition_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY competition_id ORDER BY
            CASE WHEN timed THEN CAST(time_seconds AS BIGINT) ELSE -CAST(score AS BIGINT) END ASC NULLS LAST, participation_id) AS INTEGER) AS position,
       score, time_seconds, date_diff('day', end_date, DATE '2026-12-14') > 7 AS is_official
FROM scored
"""

CORRECT_RESULTS_SQL = f"""
WITH r AS (
  SELECT r.result_id, p.competition_id, r.score, r.time_seconds, {_TIMED_SQL} AS timed,
         {_draw_sql("correct", "r.result_id")} < 0.02 AS corrected
  FROM {_st("results", "result_id", before="2026-12-10")} r
  JOIN {_st("participation", "participation_id", before="2026-12-10")} p ON r.result_id = p.participation_id
  LEFT JOIN {_st("competitions", "competition_id", before="2026-12-10")} c ON p.competition_id = c.competition_id
  LEFT JOIN {_st("sport_types", "sport_type_id", before="2026-12-10")} s ON c.sport_type_id = s.sport_type_id),
fixed AS (
  SELECT result_id, competition_id, timed, corrected,
         CAST(CASE WHEN corrected AND score IS NOT NULL
                   THEN greatest(0, score + CAST(floor(5 * {_draw_sql("dscore", "result_id")}) AS INTEGER) - 2) ELSE score END AS INTEGER) AS score,
         CAST(CASE WHEN corrected AND time_seconds IS NOT NULL
                   THEN greatest(1, time_seconds + CAST(floor(181 * {_draw_sql("dtime", "result_id")}) AS INTEGER) - 90) ELSE time_seconds END AS INTEGER) AS time_seconds
  FROM r)
SELECT result_id, competition_id, score, time_seconds,
       CAST(ROW_NUMBER() OVER (PARTITION BY competition_id ORDER BY
            CASE WHEN timed THEN CAST(time_seconds AS BIGINT) ELSE -CAST(score AS BIGINT) END ASC NULLS LAST, result_id) AS INTEGER) AS position,
       corrected
FROM fixed WHERE competition_id IN (SELECT competition_id FROM fixed WHERE corrected)
"""

WAITLIST_DAILY_SQL = f"""
WITH ev AS ({_UPCOMING_1210}),
cancelled AS ({CANCEL_REGISTRATIONS_SQL}),
e AS {_st("participation", "participation_id", before="2026-12-10")},
w AS {_st("competition_waitlist", "waitlist_id", before="2026-12-10")},
e1 AS (SELECT competition_id, CASE WHEN participation_id IN (SELECT participation_id FROM cancelled) THEN 'cancelled'
                                   ELSE status END AS status FROM e),
cnt AS (SELECT competition_id, COUNT(*) AS n FROM e1 WHERE {_NOT_CANCELLED_SQL.format(c="status")} GROUP BY 1),
wc AS (SELECT competition_id, COUNT(*) AS n FROM w WHERE lower(status) = 'waiting' GROUP BY 1),
free AS (SELECT ev.competition_id, ev.capacity - COALESCE(cnt.n, 0) AS free_places
         FROM ev LEFT JOIN cnt USING (competition_id) LEFT JOIN wc USING (competition_id)
         WHERE ev.capacity - COALESCE(cnt.n, 0) > 0 AND COALESCE(wc.n, 0) > 0),
ranked AS (SELECT w.*, f.free_places,
                  ROW_NUMBER() OVER (PARTITION BY w.competition_id ORDER BY w.added_at ASC NULLS LAST, w.waitlist_id) AS rank
           FROM w JOIN free f ON w.competition_id = f.competition_id WHERE lower(w.status) = 'waiting'),
hi AS (SELECT COALESCE(MAX(participation_id), 0) AS m FROM participation
       WHERE TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2), '') AS DATE) < DATE '2026-12-10'),
promoted AS (SELECT *, (SELECT m FROM hi) + ROW_NUMBER() OVER (ORDER BY competition_id, rank) AS pid
             FROM ranked WHERE rank <= free_places)
SELECT 'participation' AS entity, participation_id AS id, competition_id, member_id, status, CAST(NULL AS BIGINT) AS linked_id
FROM cancelled
UNION ALL SELECT 'participation', pid, competition_id, member_id, 'registered', waitlist_id FROM promoted
UNION ALL SELECT 'competition_waitlist', waitlist_id, competition_id, member_id, 'promoted', pid FROM promoted
"""

RESULTS_DAILY_SQL = f"""
WITH pub AS ({PUBLISH_RESULTS_SQL}),
old AS {_st("results", "result_id", before="2026-12-14")},
s1 AS (SELECT result_id, score, time_seconds, is_official FROM old WHERE result_id NOT IN (SELECT result_id FROM pub)
       UNION ALL SELECT result_id, score, time_seconds, is_official FROM pub),
r AS (
  SELECT s1.result_id, p.competition_id, s1.score, s1.time_seconds, s1.is_official, {_TIMED_SQL} AS timed,
         {_draw_sql("correct", "s1.result_id")} < 0.02 AS corrected
  FROM s1 JOIN {_st("participation", "participation_id", before="2026-12-14")} p ON s1.result_id = p.participation_id
  LEFT JOIN {_st("competitions", "competition_id", before="2026-12-14")} c ON p.competition_id = c.competition_id
  LEFT JOIN {_st("sport_types", "sport_type_id", before="2026-12-14")} s ON c.sport_type_id = s.sport_type_id),
fixed AS (
  SELECT result_id, competition_id, timed, corrected, is_official,
         CAST(CASE WHEN corrected AND score IS NOT NULL
                   THEN greatest(0, score + CAST(floor(5 * {_draw_sql("dscore", "result_id")}) AS INTEGER) - 2) ELSE score END AS INTEGER) AS score,
         CAST(CASE WHEN corrected AND time_seconds IS NOT NULL
                   THEN greatest(1, time_seconds + CAST(floor(181 * {_draw_sql("dtime", "result_id")}) AS INTEGER) - 90) ELSE time_seconds END AS INTEGER) AS time_seconds
  FROM r),
reranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY competition_id ORDER BY
            CASE WHEN timed THEN CAST(time_seconds AS BIGINT) ELSE -CAST(score AS BIGINT) END ASC NULLS LAST, result_id) AS INTEGER) AS position
  FROM fixed WHERE competition_id IN (SELECT competition_id FROM fixed WHERE corrected))
SELECT p.result_id, p.competition_id, COALESCE(x.position, p.position) AS position,
       CASE WHEN x.result_id IS NOT NULL THEN x.score ELSE p.score END AS score,
       CASE WHEN x.result_id IS NOT NULL THEN x.time_seconds ELSE p.time_seconds END AS time_seconds,
       p.is_official, 'published' AS change
FROM pub p LEFT JOIN reranked x ON p.result_id = x.result_id
UNION ALL
SELECT result_id, competition_id, position, score, time_seconds, is_official, 'corrected'
FROM reranked WHERE corrected AND result_id NOT IN (SELECT result_id FROM pub)
"""
