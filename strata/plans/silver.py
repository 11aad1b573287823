"""Silver and gold jobs over delivered tables: prepared changes, histories and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import surrogate
from strata.functions.text import clean_strings
from strata.operators.history import (
    END_AT,
    INGEST_TS,
    START_AT,
    current_view,
    point_in_time_lookup,
    prepare_changes,
    scd2_history,
    valid_at,
)
from strata.operators.latest import latest_per_key
from strata.operators.quality import expect_or_fail, not_null_rules, violation_counts
from strata.plans.catalog import bronze_rows, delivered
from strata.plans.entities import MONITORING_STATE, MEMBERS, PARTICIPATION, SILVER_ENTITIES, entity
from strata.session import new_run_dir
from strata.sources.delivered import DELIVERY_ORDER
from strata.sources.export import write_table
from strata.sources.ingest import DEFAULT_RUN_TS

TIEBREAK = list(DELIVERY_ORDER)


def prepared(spark: SparkSession, source_dir: str, name: str, run_ts: str = DEFAULT_RUN_TS, keep_order: bool = False) -> DataFrame:
    """Prepared change rows of one entity; ``keep_order`` keeps the delivery tiebreak columns."""
    e = entity(name)
    return prepare_changes(bronze_rows(spark, source_dir, name, run_ts), e, keep=TIEBREAK if keep_order else ())


def entity_history(changes: DataFrame, name: str) -> DataFrame:
    """History of prepared change rows that still carry the delivery tiebreak columns."""
    e = entity(name)
    return scd2_history(changes, [e.rk], INGEST_TS, tiebreak=TIEBREAK)


def history(spark: SparkSession, source_dir: str, name: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Silver history of one entity, rebuilt from every delivered row."""
    return entity_history(prepared(spark, source_dir, name, run_ts, keep_order=True), name)


def gold_view(history_df: DataFrame, name: str) -> DataFrame:
    e = entity(name)
    return current_view(history_df, e.surrogate_columns, e.gold)


# -- members ---------------------------------------------------------------------------


def members_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members bronze rows as keyed, cleaned change rows (one per delivered row)."""
    return prepared(spark, source_dir, "members")


def members_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of members, one row per version, sequenced by ingest time."""
    return history(spark, source_dir, "members")


def members_current(spark: SparkSession, source_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Current member versions under business names, written to ``<gold_dir>/members`` in place of the last ones.

    Without ``gold_dir`` the view goes to a fresh run folder.
    """
    view = gold_view(members_history(spark, source_dir), "members")
    return write_table(view, f"{gold_dir or new_run_dir(spark, 'members_current')}/members")


def members_as_of(spark: SparkSession, source_dir: str, t: str = "2026-11-15 00:00:00") -> DataFrame:
    """Each member's recorded state at instant ``t``, with the version's start."""
    h = valid_at(members_history(spark, source_dir), t)
    return h.select(
        F.col("MEM_Member_Id").alias("member_id"),
        F.col("MEM_LastName_Name").alias("last_name"),
        F.col("MEM_Address_Id").alias("address_id"),
        F.col("MEM_Email_Desc").alias("email"),
        F.col("MEM_Phone_Desc").alias("phone"),
        F.col(START_AT).alias("valid_from"),
    )


def entries_with_member_version(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Each entry change with the member version valid when the change was ingested."""
    rows = bronze_rows(spark, source_dir, "participation", run_ts)
    left = latest_per_key(
        rows.select("participation_id", INGEST_TS, "member_id", *TIEBREAK), ["participation_id", INGEST_TS], TIEBREAK
    ).drop(*TIEBREAK)
    return point_in_time_lookup(
        left,
        members_history(spark, source_dir),
        left_key="member_id",
        right_key="MEM_Member_Id",
        event_time=INGEST_TS,
        columns=[("MEM_Rk", "MEM_Rk"), (START_AT, "member_valid_from"), ("MEM_LastName_Name", "last_name"), ("MEM_Address_Id", "address_id")],
    )


def cleaned_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered member row with strings trimmed of spaces and blanks as NULL."""
    return clean_strings(delivered(spark, source_dir, "members"))


def participation_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity and foreign surrogates of entries, hashed from the ids without joins."""
    ids = delivered(spark, source_dir, "participation").select("participation_id", "competition_id", "member_id", "club_id").distinct()
    return ids.select(
        "*",
        surrogate(F.col("participation_id")).alias("PART_Rk"),
        surrogate(F.col("competition_id")).alias("PART_COMP_Rk"),
        surrogate(F.col("member_id")).alias("PART_MEM_Rk"),
        surrogate(F.col("club_id")).alias("PART_CLB_Rk"),
    )


def participation_ingest(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Ingest time, ingest date and source file of every delivered entry row."""
    return bronze_rows(spark, source_dir, "participation", run_ts).select(
        "participation_id", "source_file", "file_row", "_ingest_ts", "_ingest_date", "_source_file"
    )


def payments_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment, the delivered row with the highest ``updated_at``, ties by delivery order."""
    rows = delivered(spark, source_dir, "membership_payments")
    e = entity("membership_payments")
    return latest_per_key(rows, ["payment_id"], ["updated_at", *TIEBREAK]).select(*e.source_columns)


# -- checks ----------------------------------------------------------------------------

QUALITY_RULES: tuple[tuple[str, str], ...] = tuple(
    [(e.name, c) for e in SILVER_ENTITIES for c in e.business_key]
    + [("club_weather_daily", "weather_date"), ("club_weather_daily", "club_id")]
)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soft not-null checks per table: all rows and the violating ones, nothing dropped."""
    parts = []
    tables: dict[str, list[str]] = {}
    for t, c in QUALITY_RULES:
        tables.setdefault(t, []).append(c)
    for t, cols in tables.items():
        parts.append(violation_counts(delivered(spark, source_dir, t), not_null_rules(cols), {"table_name": t}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("rows").cast("long"), F.col("violations").cast("long"))


def hard_check_counts(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Not-null counts of each silver entity's key over its prepared rows (lazy)."""
    parts = []
    for e in SILVER_ENTITIES:
        rows = prepared(spark, source_dir, e.name, run_ts)
        parts.append(violation_counts(rows, not_null_rules(list(e.silver_key)), {"entity": e.name}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "rule", F.col("violations").cast("long"))


def hard_checks(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Fail-fast key checks over every entity's prepared rows; raises listing failed rules."""
    counts = hard_check_counts(spark, source_dir, run_ts).cache()
    rows = counts.collect()
    failed = {f"{r['entity']}: {r['rule']}": r["violations"] for r in rows if r["violations"] > 0}
    counts.unpersist()
    if failed:
        from strata.operators.quality import ExpectationFailed

        raise ExpectationFailed(failed)
    return spark.createDataFrame(rows, "entity string, rule string, violations bigint")


def check_prepared_keys(changes: DataFrame, name: str) -> None:
    """Raise before a silver write when any prepared business key is NULL."""
    e = entity(name)
    expect_or_fail(changes, not_null_rules(list(e.silver_key)))


__all__ = [
    "END_AT",
    "MEMBERS",
    "PARTICIPATION",
    "check_prepared_keys",
    "cleaned_members",
    "entity_history",
    "entries_with_member_version",
    "gold_view",
    "hard_checks",
    "history",
    "members_as_of",
    "members_current",
    "members_history",
    "members_prepared",
    "participation_ingest",
    "participation_surrogates",
    "payments_latest",
    "prepared",
    "quality_report",
]


# -- the same queries in SQL, over the delivered tables registered as views ----------------

LATEST_PER_KEY_SQL = """
SELECT payment_id, membership_id, member_id, amount_nok, currency, method, status, attempt, created_at, paid_at, updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST,
             file_modified_at DESC, source_file DESC, file_row DESC) AS rn FROM membership_payments) t
WHERE rn = 1
"""

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c} not null' AS rule, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, c in QUALITY_RULES
)

CLEAN_STRINGS_SQL = "SELECT " + ", ".join(
    f"NULLIF(TRIM({n}, ' '), '') AS {n}" if t.simpleString() == "string" else n
    for n, t in MEMBERS.columns + (("source_file", MEMBERS.schema["source_file"].dataType),)
) + ", file_modified_at, file_row FROM members"


def prepared_sql(name: str, run_ts: str = DEFAULT_RUN_TS, keep_order: bool = False) -> str:
    """SQL (DuckDB) of :func:`prepared`: cleaned, renamed, hashed change rows with ``_ingest_ts``."""
    from strata.functions.dates import ingest_times_sql
    from strata.functions.keys import surrogate_sql_steps

    e = entity(name)
    kinds = {n: t.simpleString() for n, t in e.columns}
    steps = []
    key = e.business_key[0]
    if len(e.business_key) == 1:
        steps += surrogate_sql_steps(key, e.rk)
    else:
        prev = None
        for i, k in enumerate(e.business_key):
            part = f"{e.rk}__{i}"
            steps += surrogate_sql_steps(k, part, 42 if prev is None else prev)
            prev = part
        nulls = " OR ".join(f"{k} IS NULL" for k in e.business_key)
        steps.append((e.rk, f"CASE WHEN {nulls} THEN NULL ELSE {prev} END"))
    for fk, src in e.foreign_keys:
        steps += surrogate_sql_steps(src, fk)
    mapped = [(src, dst) for src, dst in e.mapping if src in kinds]
    vals = [f"NULLIF(TRIM({src}, ' '), '') AS {dst}" if kinds[src] == "string" else f"{src} AS {dst}" for src, dst in mapped]
    order = ", file_modified_at, source_file, file_row" if keep_order else ""
    cols = [e.rk] + [fk for fk, _ in e.foreign_keys] + [dst for _, dst in mapped] + ["_ingest_ts"]
    rows = (
        f"SELECT d.*, i._ingest_ts FROM {name} d JOIN {ingest_times_sql(name, run_ts)} i ON d.source_file = i.source_file"
    )
    from strata.functions.dates import chain_sql

    return f"SELECT {', '.join(cols)}{order} FROM (SELECT *, {', '.join(vals)} FROM {chain_sql(f'({rows})', steps)})"


def history_sql(name: str, run_ts: str = DEFAULT_RUN_TS) -> str:
    """SQL (DuckDB) of :func:`history`, written with window functions over the change rows."""
    e = entity(name)
    rk = e.rk
    kinds = {n for n, _ in e.columns}
    cols = [rk] + [fk for fk, _ in e.foreign_keys] + [dst for src, dst in e.mapping if src in kinds]
    tracked = cols[1:]
    w = f"(PARTITION BY {rk} ORDER BY _ingest_ts)"
    differs = " OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER {w}" for c in tracked)
    return f"""
WITH prep AS ({prepared_sql(name, run_ts, keep_order=True)}),
one AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {rk}, _ingest_ts
        ORDER BY file_modified_at DESC, source_file DESC, file_row DESC) AS _rn FROM prep) WHERE _rn = 1),
flagged AS (SELECT *, CASE WHEN LAG(_ingest_ts) OVER {w} IS NULL OR {differs} THEN 1 ELSE 0 END AS _opens FROM one),
versioned AS (SELECT *, SUM(_opens) OVER (PARTITION BY {rk} ORDER BY _ingest_ts ROWS UNBOUNDED PRECEDING) AS _v FROM flagged),
spans AS (SELECT *, MAX(_ingest_ts) OVER (PARTITION BY {rk}, _v) AS _last FROM versioned)
SELECT {', '.join(cols)}, _last AS _ingest_ts, _ingest_ts AS __START_AT,
       LEAD(_ingest_ts) OVER (PARTITION BY {rk} ORDER BY _ingest_ts) AS __END_AT
FROM spans WHERE _opens = 1
"""


def current_view_sql(name: str) -> str:
    e = entity(name)
    cols = ", ".join(e.surrogate_columns + [f"{src} AS {dst}" for src, dst in e.gold if src != "RES_Position_No"])
    return f"SELECT {cols} FROM ({history_sql(name)}) h WHERE __END_AT IS NULL"


SCD2_HISTORY_SQL = history_sql("members")

CURRENT_VIEW_SQL = current_view_sql("members")

HISTORY_AS_OF_SQL = f"""
SELECT MEM_Member_Id AS member_id, MEM_LastName_Name AS last_name, MEM_Address_Id AS address_id, MEM_Email_Desc AS email,
       MEM_Phone_Desc AS phone, __START_AT AS valid_from
FROM ({SCD2_HISTORY_SQL}) h
WHERE __START_AT <= TIMESTAMP '2026-11-15 00:00:00' AND (__END_AT IS NULL OR TIMESTAMP '2026-11-15 00:00:00' < __END_AT)
"""


def _ingested(name: str) -> str:
    from strata.functions.dates import ingest_times_sql

    return f"(SELECT d.*, i._ingest_ts FROM {name} d JOIN {ingest_times_sql(name)} i ON d.source_file = i.source_file)"


POINT_IN_TIME_LOOKUP_SQL = f"""
WITH l AS (SELECT participation_id, _ingest_ts, member_id FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY participation_id, _ingest_ts
                    ORDER BY file_modified_at DESC, source_file DESC, file_row DESC) AS rn FROM {_ingested("participation")}) WHERE rn = 1),
h AS ({SCD2_HISTORY_SQL})
SELECT l.participation_id, l._ingest_ts, l.member_id, h.MEM_Rk, h.__START_AT AS member_valid_from,
       h.MEM_LastName_Name AS last_name, h.MEM_Address_Id AS address_id
FROM l LEFT JOIN h ON l.member_id = h.MEM_Member_Id AND h.__START_AT <= l._ingest_ts
                   AND (h.__END_AT IS NULL OR l._ingest_ts < h.__END_AT)
"""

PREPARE_CHANGES_SQL = prepared_sql("members")

INGEST_METADATA_SQL = f"""
SELECT participation_id, source_file, file_row, _ingest_ts, CAST(_ingest_ts AS DATE) AS _ingest_date, source_file AS _source_file
FROM {_ingested("participation")} p
"""


def _surrogate_keys_sql() -> str:
    from strata.functions.dates import chain_sql
    from strata.functions.keys import surrogate_sql_steps

    steps = []
    for col, name in [("participation_id", "PART_Rk"), ("competition_id", "PART_COMP_Rk"), ("member_id", "PART_MEM_Rk"), ("club_id", "PART_CLB_Rk")]:
        steps += surrogate_sql_steps(col, name)
    return (
        "SELECT participation_id, competition_id, member_id, club_id, PART_Rk, PART_COMP_Rk, PART_MEM_Rk, PART_CLB_Rk FROM ("
        f"SELECT * FROM {chain_sql('(SELECT DISTINCT participation_id, competition_id, member_id, club_id FROM participation)', steps)})"
    )


SURROGATE_KEYS_SQL = _surrogate_keys_sql()


def bronze_first_sql(name: str, keys: list[str]) -> str:
    """SQL (DuckDB) of the first-arrival bronze table: one row per key, ingest columns added."""
    e = entity(name)
    src = ", ".join(e.source_columns)
    return f"""
SELECT {src}, _ingest_ts, CAST(_ingest_ts AS DATE) AS _ingest_date, source_file AS _source_file FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {', '.join(keys)} ORDER BY file_modified_at, source_file, file_row) AS rn
  FROM {_ingested(name)}) WHERE rn = 1
"""


DEDUP_FIRST_SQL = bronze_first_sql("competitions", ["competition_id"])

CLUB_WEATHER_DAILY_BRONZE_SQL = bronze_first_sql("club_weather_daily", ["weather_date", "club_id"])

CLUB_WEATHER_MONITORING_BRONZE_SQL = bronze_first_sql("club_weather_monitoring", list(MONITORING_STATE))

WEATHER_STATIONS_BRONZE_SQL = bronze_first_sql("weather_stations", ["station_id"])

DEDUP_DAILY_SQL = f"""
SELECT {', '.join(MEMBERS.source_columns)}, _ingest_ts, _ingest_date, source_file AS _source_file FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id, _ingest_date ORDER BY file_modified_at DESC, source_file DESC, file_row DESC) AS rn
  FROM (SELECT *, CAST(_ingest_ts AS DATE) AS _ingest_date FROM {_ingested("members")})) WHERE rn = 1
"""

FLOW_HISTORY_SQL = {e.name: history_sql(e.name) for e in SILVER_ENTITIES}

CLUB_SPORTS_FLOW_SQL = history_sql("club_sports")

FULL_REFRESH_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{e.name}' AS dataset, COUNT(*) AS rows FROM {e.name}" for e in SILVER_ENTITIES]
    + ["SELECT 'bronze', 'club_weather_daily', COUNT(*) FROM (SELECT DISTINCT weather_date, club_id FROM club_weather_daily)"]
    + [f"SELECT 'silver', '{e.name}', COUNT(*) FROM ({history_sql(e.name)})" for e in SILVER_ENTITIES]
    + [f"SELECT 'gold', '{e.name}', COUNT(*) FROM ({history_sql(e.name)}) WHERE __END_AT IS NULL" for e in SILVER_ENTITIES]
)
