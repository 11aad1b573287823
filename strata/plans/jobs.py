"""Runnable daily jobs: compute the day's changes, then write state, landing export and ledger.

Each job writes under a run folder inside the shared checkpoint folder (or ``run_dir``):

* ``changes/<table>/<day>/``  the changed rows with their change label, returned read back
* ``landing/<table>/<day>/[<owner>/]``  full row images of the changed rows, as a drop
* ``state/<table>/<day>/``  the table state after the job
* ``ledger/``  id ranges reserved by jobs that allocate ids, unless they get the ``ledger_dir`` that all jobs share

Every folder is overwritten as a whole, and all inputs are immutable delivered tables, so a
rerun for the same day writes the same rows and leaves the same state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import code
from strata.operators.changes import replace_rows, upsert
from strata.operators.latest import latest_per_key
from strata.plans import affiliations as aff
from strata.plans import events as ev
from strata.plans import memberships as ms
from strata.plans import members as mem
from strata.plans.catalog import delivered, state
from strata.plans.entities import DELIVERED_TABLES, entity
from strata.plans.rules import age_affinity, SAME_COUNTY, SAME_MUNICIPALITY, weather_label
from strata.functions.dates import age_on, parse_date
from strata.session import new_run_dir
from strata.sources.delivered import DELIVERY_ORDER, current_state, drop_date
from strata.sources.export import export_landing, read_if_present, write_table
from strata.sources.ledger import IdLedger, ledger_name


def _run(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, name)


def materialize(inputs: dict[str, DataFrame], run: str) -> dict[str, DataFrame]:
    """Write each starting state once under ``<run>/inputs/`` and read it back.

    Every step of a job then reads the written state instead of re-aggregating the delivered
    history, and the lineage is cut in the shared folder, so a lost executor recomputes
    from these files.
    """
    out = {}
    for name, df in inputs.items():
        out[name] = write_table(df, f"{run}/inputs/{name}")
    return out


def apply_changes(
    spark: SparkSession,
    run: str,
    table: str,
    key: list[str],
    before: DataFrame,
    changes: DataFrame,
    day,
    *,
    owner: str | None = None,
    full_rows: DataFrame | None = None,
) -> DataFrame:
    """Write changes, export their full rows and the new state; return the changes read back.

    The changes are persisted while the job runs: the full rows and the new state are built
    on the same plan, so the cache serves them instead of a second evaluation. A lost cached
    block is recomputed, and gives the same rows because every decision is deterministic.
    """
    day = parse_date(day).isoformat()
    changes = changes.persist()
    try:
        written = write_table(changes, f"{run}/changes/{table}/{day}" + (f"/{owner}" if owner else ""))
        rows = full_rows if full_rows is not None else written
        rows = rows.select(*before.columns)
        export_landing(rows, f"{run}/landing", table, day, owner)
    finally:
        changes.unpersist()
    exported = spark.read.parquet(f"{run}/landing/{table}/{day}" + (f"/{owner}" if owner else ""))
    write_table(replace_rows(before, exported.select(*before.columns), key), f"{run}/state/{table}/{day}")
    return written


def _full(before: DataFrame, changed: DataFrame, key: str, stamp_cols: dict | None = None) -> DataFrame:
    """Changed rows completed with the state's other columns (new keys get NULLs or stamps)."""
    missing = [c for c in before.columns if c not in changed.columns]
    out = changed.join(before.select(key, *missing), key, "left") if missing else changed
    for c, v in (stamp_cols or {}).items():
        # a creation time survives an update; every other stamp is the job's
        out = out.withColumn(c, F.coalesce(F.col(c), v) if c == "created_at" else v)
    return out.select(*before.columns)


# -- memberships and payments -------------------------------------------------------------


def memberships_daily(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    """Expire, open and renew memberships for ``as_of``; export the changes."""
    run = _run(spark, "memberships_daily", run_dir)
    inputs = materialize(ms.memberships_inputs(spark, source_dir, as_of), run)
    before = inputs["memberships"]
    new_state, changes = ms.memberships_day(spark, source_dir, as_of, inputs)
    full = new_state.join(changes.select("membership_id"), "membership_id", "left_semi")
    return apply_changes(spark, run, "memberships", ["membership_id"], before, changes, as_of, full_rows=full)


def payments_daily(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None,
                   cap: int | None = 2000) -> DataFrame:
    """Bill, settle and retry payments for ``as_of``; export the changes. ``cap`` bounds the invoices and the retries of a day."""
    run = _run(spark, "payments_daily", run_dir)
    inputs = materialize(ms.payments_inputs(spark, source_dir, as_of), run)
    before = inputs["membership_payments"]
    new_state, changes = ms.payments_day(spark, source_dir, as_of, inputs, cap)
    full = new_state.join(changes.select("payment_id"), "payment_id", "left_semi")
    return apply_changes(spark, run, "membership_payments", ["payment_id"], before, changes, as_of, full_rows=full)


def _single(spark, source_dir, name, table, key, before, changes, as_of, run_dir, stamps=None):
    run = _run(spark, name, run_dir)
    full = _full(before, changes, key, stamps)
    return apply_changes(spark, run, table, [key], before, changes, as_of, full_rows=full)


def expire_memberships(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "memberships", before=as_of)
    return _single(spark, source_dir, "expire_memberships", "memberships", "membership_id", before,
                   ms.expire_memberships(spark, source_dir, as_of), as_of, run_dir)


def open_memberships(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "memberships", through=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "open_memberships", "memberships", "membership_id", before,
                   ms.open_memberships(spark, source_dir, as_of), as_of, run_dir, {"created_at": stamp, "updated_at": stamp})


def renew_memberships(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "memberships", before=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "renew_memberships", "memberships", "membership_id", before,
                   ms.renew_memberships(spark, source_dir, as_of), as_of, run_dir, {"created_at": stamp, "updated_at": stamp})


def bill_memberships(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "membership_payments", through=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "bill_memberships", "membership_payments", "payment_id", before,
                   ms.bill_memberships(spark, source_dir, as_of), as_of, run_dir,
                   {"currency": F.lit("NOK"), "created_at": stamp, "updated_at": stamp})


def settle_invoices(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", cap: int = 2000, run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "membership_payments", before=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "settle_invoices", "membership_payments", "payment_id", before,
                   ms.settle_invoices(spark, source_dir, as_of, cap), as_of, run_dir, {"updated_at": stamp})


def retry_payments(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None, cap: int | None = 2000) -> DataFrame:
    """Retry failed payments, in the currency of the attempt before; ``cap`` bounds the candidates of a day."""
    before = state(spark, source_dir, "membership_payments", before=as_of)
    stamp = _noon(as_of)
    retries = ms.retry_payments(spark, source_dir, as_of, cap)
    full = _full(before, retries, "payment_id", {"created_at": stamp, "updated_at": stamp, "paid_at": F.when(F.col("status") == "paid", stamp)})
    failed = before.select((F.col("payment_id") + 1).alias("payment_id"), "currency")
    full = full.drop("currency").join(failed, "payment_id", "left").select(full.columns)
    return apply_changes(spark, _run(spark, "retry_payments", run_dir), "membership_payments", ["payment_id"], before, retries, as_of, full_rows=full)


def memberships_upsert(spark: SparkSession, source_dir: str, day: str = "2026-12-01", run_dir: str | None = None) -> DataFrame:
    """Merge the day's membership drop into the state before that day; write the result."""
    run = _run(spark, "upsert", run_dir)
    e = entity("memberships")
    target = state(spark, source_dir, "memberships", before=day, clean=False)
    rows = delivered(spark, source_dir, "memberships").where(drop_date(F.col("source_file")) == F.lit(parse_date(day)))
    source = latest_per_key(rows, ["membership_id"], list(DELIVERY_ORDER)).select(*e.source_columns)
    merged = upsert(target, source, ["membership_id"])
    return write_table(merged, f"{run}/state/memberships/{day}")


# -- members ------------------------------------------------------------------------------


def members_daily(spark: SparkSession, source_dir: str, day: str = "2026-12-01", run_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Apply the day's member drop: export only inserts and real updates, record new ids."""
    run = _run(spark, "members_daily", run_dir)
    before = state(spark, source_dir, "members", before=day)
    changes = mem.member_changes(spark, source_dir, day)
    written = apply_changes(spark, run, "members", ["member_id"], before, changes, day, full_rows=changes.drop("change_kind"))
    inserts = written.where(F.col("change_kind") == "insert").agg(F.count(F.lit(1)).alias("n"), F.min("member_id").alias("lo"), F.max("member_id").alias("hi")).first()
    if inserts["n"]:
        given = spark.range(1).select(
            F.lit(ledger_name("members", "delivered")).alias("table_name"), F.lit(parse_date(day)).alias("run_date"), F.lit(inserts["lo"] - 1).alias("start_id"),
            F.lit(inserts["hi"]).alias("end_id"), F.lit(inserts["n"]).alias("n_rows"), F.lit("ids came with the drop").alias("notes"),
        )
        IdLedger(spark, ledger_dir or f"{run}/ledger").record("members", given)
    return written


def patch_members(spark: SparkSession, source_dir: str, day: str = "2026-12-01", run_dir: str | None = None) -> DataFrame:
    """Apply the moves and surnames that members reported on ``day``; export the members that really change."""
    run = _run(spark, "patch_members", run_dir)
    before = write_table(state(spark, source_dir, "members", through=day), f"{run}/inputs/members")
    reports = mem.drop_of(spark, source_dir, "member_changes", day)
    changes = mem.patched_members(before, reports)
    return apply_changes(spark, run, "members", ["member_id"], before, changes, day, owner="reported", full_rows=changes)


def allocate_member_ids(spark: SparkSession, source_dir: str, day: str = "2026-12-19", previous_end: int = 0,
                        owner: str | None = None, run_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Consecutive new ids for the day's new members after the table maximum and ledger."""
    run = _run(spark, "allocate_ids", run_dir)
    _, _, new = mem.new_ids_for_members(spark, source_dir, day, previous_end)
    d = parse_date(day)
    members = state(spark, source_dir, "members", clean=False)
    table_max = members.where(F.col("created_at") < F.lit(d)).agg(F.coalesce(F.max("member_id"), F.lit(0)).alias("m")).first()["m"]
    n = new.count()
    start = IdLedger(spark, ledger_dir or f"{run}/ledger").reserve("members", day, n, max(int(table_max), previous_end), owner)
    from strata.operators.changes import allocate_ids

    return allocate_ids(new, ["original_member_id"], start, "member_id").select("original_member_id", "member_id")


# -- affiliations ---------------------------------------------------------------------------


def affiliations_daily(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    """First affiliations of new members and transfers for ``as_of``; export the changes."""
    run = _run(spark, "affiliations_daily", run_dir)
    before = materialize({"affiliations": state(spark, source_dir, "affiliations", through=as_of)}, run)["affiliations"]
    stamp = _noon(as_of)
    return _single(spark, source_dir, "affiliations_daily", "affiliations", "affiliation_id", before,
                   aff.affiliations_day(spark, source_dir, as_of), as_of, run, {"created_at": stamp, "updated_at": stamp})


def open_affiliations(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "affiliations", through=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "open_affiliations", "affiliations", "affiliation_id", before,
                   aff.open_affiliations(spark, source_dir, as_of), as_of, run_dir, {"created_at": stamp, "updated_at": stamp})


def apply_transfers(spark: SparkSession, source_dir: str, as_of: str = "2026-12-19", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "affiliations", before=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "apply_transfers", "affiliations", "affiliation_id", before,
                   aff.apply_transfers(spark, source_dir, as_of), as_of, run_dir, {"created_at": stamp, "updated_at": stamp})


# -- entries, waiting list and results --------------------------------------------------------


def cancel_registrations(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", rate: float = 0.005,
                         cap: int = 50000, run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "participation", before=as_of)
    return _single(spark, source_dir, "cancel_registrations", "participation", "participation_id", before,
                   ev.cancel_registrations(spark, source_dir, as_of, rate, cap), as_of, run_dir)


def promote_waitlist(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None,
                     ledger_dir: str | None = None) -> DataFrame:
    """Promotions: new entries and promoted waitlist rows, exported under owner waitlist_promo."""
    run = _run(spark, "promote_waitlist", run_dir)
    inputs = materialize({k: v for k, v in ev.event_inputs(spark, source_dir, as_of).items() if k != "results"}, run)
    comps, sports = inputs["competitions"], inputs["sport_types"]
    entries, waitlist = inputs["participation"], inputs["competition_waitlist"]
    after_id = ev.max_id_before(spark, source_dir, "participation", "participation_id", as_of)
    free = ev.free_places(ev.upcoming(comps, sports, as_of), entries, waitlist)
    chosen = ev.waiting_to_promote(waitlist, free)
    n = chosen.count()
    start = IdLedger(spark, ledger_dir or f"{run}/ledger").reserve("participation", as_of, n, after_id, "waitlist_promo")
    promoted = ev.promotions(chosen, start, as_of)
    written = write_table(promoted, f"{run}/changes/participation/{as_of}/waitlist_promo")
    new_entries = written.withColumn("status_updated_at", F.col("registered_at")).select(*entries.columns)
    export_landing(new_entries, f"{run}/landing", "participation", as_of, "waitlist_promo")
    write_table(replace_rows(entries, new_entries, ["participation_id"]), f"{run}/state/participation/{as_of}")
    wl = waitlist.join(written.select("waitlist_id", F.col("participation_id").alias("_pid")), "waitlist_id", "inner")
    wl = wl.withColumns({"status": F.lit("promoted"), "promoted_participation_id": F.col("_pid"), "updated_at": _noon(as_of)}).drop("_pid")
    export_landing(wl.select(*waitlist.columns), f"{run}/landing", "competition_waitlist", as_of, "waitlist_promo")
    write_table(replace_rows(waitlist, wl.select(*waitlist.columns), ["waitlist_id"]), f"{run}/state/competition_waitlist/{as_of}")
    return written


def waitlist_daily(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None,
                   ledger_dir: str | None = None) -> DataFrame:
    """Cancellations, then promotions into the freed places; export both tables' changes."""
    run = _run(spark, "waitlist_daily", run_dir)
    inputs = materialize({k: v for k, v in ev.event_inputs(spark, source_dir, as_of).items() if k != "results"}, run)
    held = ev.max_id_before(spark, source_dir, "participation", "participation_id", as_of)
    ledger = IdLedger(spark, ledger_dir or f"{run}/ledger")
    entries2, waitlist2, changes, promoted, cancelled, wl_changed = ev.waitlist_day(
        inputs, as_of,
        keep=lambda rows, name: write_table(rows, f"{run}/steps/{as_of}/{name}"),
        reserve=lambda n: ledger.reserve("participation", as_of, n, held, "waitlist_promo"),
    )
    written = write_table(changes, f"{run}/changes/waitlist_daily/{as_of}")
    cols = entries2.columns
    export_landing(cancelled.select(*cols), f"{run}/landing", "participation", as_of)
    export_landing(promoted.withColumn("status_updated_at", F.col("registered_at")).select(*cols), f"{run}/landing", "participation", as_of, "waitlist_promo")
    export_landing(wl_changed, f"{run}/landing", "competition_waitlist", as_of, "waitlist_promo")
    write_table(entries2, f"{run}/state/participation/{as_of}")
    write_table(waitlist2, f"{run}/state/competition_waitlist/{as_of}")
    return written


def publish_results(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14", run_dir: str | None = None) -> DataFrame:
    before = state(spark, source_dir, "results", before=as_of)
    stamp = _noon(as_of)
    return _single(spark, source_dir, "publish_results", "results", "result_id", before,
                   ev.publish_results(spark, source_dir, as_of), as_of, run_dir, {"recorded_at": stamp})


def correct_results(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10", run_dir: str | None = None) -> DataFrame:
    """Corrections re-ranked per competition; the corrected rows are stamped and exported."""
    run = _run(spark, "correct_results", run_dir)
    before = state(spark, source_dir, "results", before=as_of)
    out = write_table(ev.correct_results(spark, source_dir, as_of), f"{run}/changes/results/{as_of}")
    fixed = out.where("corrected").select("result_id", "score", "time_seconds").withColumn("corrected_at", _noon(as_of))
    full = _full(before, fixed, "result_id")
    export_landing(full, f"{run}/landing", "results", as_of)
    write_table(replace_rows(before, full, ["result_id"]), f"{run}/state/results/{as_of}")
    return out


def results_daily(spark: SparkSession, source_dir: str, as_of: str = "2026-12-14", run_dir: str | None = None) -> DataFrame:
    run = _run(spark, "results_daily", run_dir)
    inputs = materialize(ev.event_inputs(spark, source_dir, as_of), run)
    before = inputs["results"]
    new_state, changes = ev.results_day(spark, source_dir, as_of, inputs)
    full = new_state.join(changes.select("result_id"), "result_id", "left_semi")
    return apply_changes(spark, run, "results", ["result_id"], before, changes, as_of, full_rows=full)


# -- weather, candidates, snapshots -----------------------------------------------------------


def classified_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest observation per (date, club) labelled and placed in the club's geography."""
    rows = delivered(spark, source_dir, "club_weather_daily")
    obs = current_state(rows, ["weather_date", "club_id"], clean=False).where(F.col("weather_date").isNotNull())
    clubs = state(spark, source_dir, "clubs", columns=["address_id"])
    addrs = state(spark, source_dir, "addresses", columns=["municipality_name", "county_name"])
    geo = clubs.join(addrs, "address_id", "left").drop("address_id")
    return obs.withColumn("condition", weather_label(F.col("precip_mm"), F.col("snow_cm"))).join(geo, "club_id", "left").select(
        "weather_date", "club_id", "station_id", "avg_temp_c", "precip_mm", "wind_mps", "snow_cm", "condition",
        "municipality_name", "county_name",
    )


def classify_weather(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Upsert classified observations into the club weather table by (weather_date, club_id)."""
    run = _run(spark, "classify_weather", run_dir)
    path = f"{run}/tables/club_weather_daily"
    rows = classified_weather(spark, source_dir)
    # Each run writes a version of its own beside the one that it reads.
    table, version = read_if_present(spark, path), 1
    if table is not None:
        latest = table.agg(F.max("version")).first()[0]
        rows = replace_rows(table.where(F.col("version") == latest).drop("version"), rows, ["weather_date", "club_id"])
        version = latest + 1
    return write_table(rows, f"{path}/version={version}")


def score_candidates(spark: SparkSession, source_dir: str, as_of: str = "2026-12-10") -> DataFrame:
    """Members with an active membership scored for upcoming events in their county.

    The pairing is an equi-join on county. There are few counties, so each one's members are dealt
    into as many parts as there are shuffle partitions, and its few upcoming events go to every part.
    """
    d = parse_date(as_of)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    addrs = state(spark, source_dir, "addresses", before=as_of, columns=["municipality_name", "county_name"]).select(
        "address_id", F.col("municipality_name").alias("muni"), F.col("county_name").alias("county"))
    comps = state(spark, source_dir, "competitions", before=as_of, columns=["status", "start_date", "address_id"])
    events = comps.where(ev.not_cancelled(F.col("status")) & F.col("start_date").between(F.lit(d), F.lit(d + _dt.timedelta(days=14))))
    events = events.join(addrs, "address_id", "inner").where(F.col("county").isNotNull()).select(
        "competition_id", "start_date", F.col("muni").alias("e_muni"), F.col("county").alias("e_county"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("e_part"))
    active = state(spark, source_dir, "memberships", before=as_of, columns=["member_id", "status"]).where(code(F.col("status")) == "active").select("member_id")
    members = state(spark, source_dir, "members", before=as_of, columns=["address_id", "birth_date"]).join(active, "member_id", "left_semi")
    members = members.join(addrs, "address_id", "inner").where(F.col("county").isNotNull()).select("member_id", "birth_date", "muni", "county")
    part = F.pmod(F.xxhash64("member_id"), F.lit(parts))
    pairs = members.join(events, (F.col("county") == F.col("e_county")) & (part == F.col("e_part")), "inner")
    age = age_on(F.col("start_date"), F.col("birth_date"))
    local = F.when(F.col("muni").eqNullSafe(F.col("e_muni")) & F.col("muni").isNotNull(), F.lit(SAME_MUNICIPALITY)).otherwise(F.lit(SAME_COUNTY))
    return pairs.select("member_id", "competition_id", (age_affinity(age) * local).alias("affinity"))


SNAPSHOT_KEYS = {name: list(entity(name).business_key) for name in DELIVERED_TABLES}


def snapshot_export(spark: SparkSession, source_dir: str, snapshot_date: str = "2026-12-20", run_dir: str | None = None) -> DataFrame:
    """Land the current state of every source table under one drop date; rows per table."""
    run = _run(spark, "snapshot_export", run_dir)
    d = parse_date(snapshot_date)
    counts = []
    for name in DELIVERED_TABLES:
        st = current_state(delivered(spark, source_dir, name), SNAPSHOT_KEYS[name])
        path = export_landing(st, f"{run}/landing", name, d)
        counts.append((name, d, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, snapshot_date date, rows bigint")


def _noon(as_of):
    from strata.functions.dates import noon

    return noon(as_of)


# -- the same queries in SQL, over the delivered tables registered as views ----------------


def _st(table: str, key: str, **kw) -> str:
    from strata.plans.entities import sql_columns
    from strata.sources.delivered import state_sql

    return state_sql(table, [key], sql_columns(table), **kw)


SCORE_CANDIDATES_SQL = f"""
WITH ad AS {_st("addresses", "address_id", before="2026-12-10")},
ev AS (SELECT c.competition_id, c.start_date, ad.municipality_name AS e_muni, ad.county_name AS e_county
       FROM {_st("competitions", "competition_id", before="2026-12-10")} c JOIN ad ON c.address_id = ad.address_id
       WHERE NOT COALESCE(lower(c.status) = 'cancelled', FALSE)
         AND c.start_date BETWEEN DATE '2026-12-10' AND DATE '2026-12-24' AND ad.county_name IS NOT NULL),
mm AS (SELECT m.member_id, m.birth_date, ad.municipality_name AS muni, ad.county_name AS county
       FROM {_st("members", "member_id", before="2026-12-10")} m JOIN ad ON m.address_id = ad.address_id
       WHERE ad.county_name IS NOT NULL AND EXISTS (
         SELECT 1 FROM {_st("memberships", "membership_id", before="2026-12-10")} s
         WHERE s.member_id = m.member_id AND lower(s.status) = 'active')),
pairs AS (SELECT mm.*, ev.*, CAST(floor(date_diff('day', mm.birth_date, ev.start_date) / 365.25) AS INTEGER) AS age
          FROM mm JOIN ev ON mm.county = ev.e_county)
SELECT member_id, competition_id,
       CAST(CASE WHEN age IS NULL THEN 0.65 WHEN age < 13 THEN 0.25 WHEN age < 19 THEN 1.25 WHEN age < 36 THEN 1.10
            WHEN age < 56 THEN 0.90 ELSE 0.65 END AS DOUBLE)
       * CAST(CASE WHEN muni IS NOT NULL AND muni = e_muni THEN 1.35 ELSE 1.12 END AS DOUBLE) AS affinity
FROM pairs
"""

CLASSIFY_WEATHER_SQL = f"""
WITH obs AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY weather_date, club_id ORDER BY
                 TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2), '') AS DATE) DESC NULLS LAST,
                 file_modified_at DESC, source_file DESC, file_row DESC) AS rn FROM club_weather_daily) WHERE rn = 1 AND weather_date IS NOT NULL),
geo AS (SELECT c.club_id, a.municipality_name, a.county_name FROM {_st("clubs", "club_id")} c
        LEFT JOIN {_st("addresses", "address_id")} a ON c.address_id = a.address_id)
SELECT o.weather_date, o.club_id, o.station_id, o.avg_temp_c, o.precip_mm, o.wind_mps, o.snow_cm,
       CASE WHEN o.precip_mm IS NULL OR o.snow_cm IS NULL THEN NULL WHEN o.precip_mm = 0 AND o.snow_cm = 0 THEN 'clear'
            WHEN o.snow_cm > 0 THEN 'snow' WHEN o.precip_mm > 20 THEN 'heavy_rain' ELSE 'rain' END AS condition,
       g.municipality_name, g.county_name
FROM obs o LEFT JOIN geo g ON o.club_id = g.club_id
"""

_MS_COLS = [n for n, _ in entity("memberships").columns]
_DROP_DAY_SQL = "TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)"


def _drop_rows_sql(table: str, key: str, day: str, cols: list[str], clean_kinds: dict | None = None) -> str:
    sel = ", ".join(
        f"NULLIF(TRIM({c}, ' '), '') AS {c}" if clean_kinds and clean_kinds.get(c) == "string" else c for c in cols
    )
    return (
        f"(SELECT {sel} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY file_modified_at DESC, source_file DESC, "
        f"file_row DESC) AS rn FROM {table} WHERE {_DROP_DAY_SQL} = DATE '{day}') WHERE rn = 1)"
    )


UPSERT_SQL = f"""
WITH t AS {_st("memberships", "membership_id", before="2026-12-01", clean=False)},
s AS {_drop_rows_sql("memberships", "membership_id", "2026-12-01", _MS_COLS)}
SELECT {', '.join(_MS_COLS)} FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.membership_id = t.membership_id)
UNION ALL SELECT {', '.join(_MS_COLS)} FROM s
"""

ALLOCATE_IDS_SQL = f"""
WITH m AS {_st("members", "member_id", clean=False)},
hi AS (SELECT COALESCE(MAX(member_id), 0) AS start FROM m WHERE created_at < DATE '2026-12-19')
SELECT member_id AS original_member_id, greatest(0, (SELECT start FROM hi)) + ROW_NUMBER() OVER (ORDER BY member_id) AS member_id
FROM m WHERE created_at = DATE '2026-12-19'
"""

_MEM_KINDS = {n: t.simpleString() for n, t in entity("members").columns}
_MEM_COLS = list(_MEM_KINDS)

MEMBERS_DAILY_SQL = f"""
WITH st AS {_st("members", "member_id", before="2026-12-01")},
p AS {_drop_rows_sql("members", "member_id", "2026-12-01", _MEM_COLS, _MEM_KINDS)}
SELECT p.*, CASE WHEN st.member_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind
FROM p LEFT JOIN st ON p.member_id = st.member_id
WHERE st.member_id IS NULL OR {' OR '.join(f'p.{c} IS DISTINCT FROM st.{c}' for c in _MEM_COLS if c != 'member_id')}
"""

PATCH_MEMBERS_SQL = f"""
WITH st AS {_st("members", "member_id", through="2026-12-01")},
c AS {_drop_rows_sql("member_changes", "change_id", "2026-12-01", ["change_id", "member_id", "new_address_id", "new_last_name", "requested_at"], {"new_last_name": "string"})},
moves AS (SELECT * FROM c WHERE new_address_id IS NOT NULL
          QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY requested_at DESC NULLS LAST, change_id DESC) = 1),
names AS (SELECT * FROM c WHERE new_last_name IS NOT NULL
          QUALIFY ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY requested_at DESC NULLS LAST, change_id DESC) = 1),
n AS (SELECT st.member_id, COALESCE(a.new_address_id, st.address_id) AS address_id, COALESCE(b.new_last_name, st.last_name) AS last_name
      FROM st LEFT JOIN moves a ON a.member_id = st.member_id LEFT JOIN names b ON b.member_id = st.member_id)
SELECT {', '.join(f"n.{c}" if c in ("address_id", "last_name") else f"st.{c}" for c in _MEM_COLS)},
       n.address_id IS DISTINCT FROM st.address_id AS moved, n.last_name IS DISTINCT FROM st.last_name AS renamed
FROM st JOIN n ON n.member_id = st.member_id
WHERE n.address_id IS DISTINCT FROM st.address_id OR n.last_name IS DISTINCT FROM st.last_name
"""

PROMOTE_WAITLIST_SQL = f"""
WITH chosen AS ({ev.TOP_K_VARIABLE_SQL}),
w AS {_st("competition_waitlist", "waitlist_id", before="2026-12-10")},
hi AS (SELECT COALESCE(MAX(participation_id), 0) AS m FROM participation WHERE {_DROP_DAY_SQL} < DATE '2026-12-10')
SELECT c.waitlist_id, (SELECT m FROM hi) + ROW_NUMBER() OVER (ORDER BY c.competition_id, c.rank) AS participation_id,
       c.competition_id, w.member_id, w.club_id, TIMESTAMP '2026-12-10 12:00:00' AS registered_at, 'registered' AS status,
       'waitlist_promo' AS source, CAST(NULL AS INTEGER) AS bib_number
FROM chosen c JOIN w ON c.waitlist_id = w.waitlist_id
"""

OPEN_AFFILIATIONS_SQL = f"""
SELECT member_id AS affiliation_id, member_id, club_id, DATE '2026-12-19' AS start_date, CAST(NULL AS DATE) AS end_date,
       'new_member' AS reason
FROM ({aff.LOCALITY_MATCH_SQL}) l
"""


def _hard_checks_sql() -> str:
    from strata.plans.entities import SILVER_ENTITIES

    return " UNION ALL ".join(
        f"SELECT '{e.name}' AS entity, '{e.silver_key[0]} not null' AS rule, COUNT(*) FILTER (WHERE {e.business_key[0]} IS NULL) AS violations FROM {e.name}"
        for e in SILVER_ENTITIES
    )


HARD_CHECKS_SQL = _hard_checks_sql()

SNAPSHOT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, DATE '2026-12-20' AS snapshot_date, COUNT(*) AS rows FROM {_st(n, ', '.join(SNAPSHOT_KEYS[n]))} s"
    for n in DELIVERED_TABLES
)
