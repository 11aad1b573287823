"""Type 2 change history and the views built on it.

History rows are entity versions valid over the half-open interval ``[__START_AT, __END_AT)``;
a NULL end marks the current version. There are no deletes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_instant
from strata.functions.keys import foreign_surrogate, surrogate
from strata.functions.text import clean_strings
from strata.operators.latest import latest_per_key

START_AT, END_AT = "__START_AT", "__END_AT"
INGEST_TS = "_ingest_ts"
TECHNICAL_COLUMNS = ("source_file", "file_modified_at", "file_row", "_ingest_date", "_source_file")


def rename_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename mapped columns; mapped sources that are absent are skipped, others kept."""
    present = set(df.columns)
    return df.withColumnsRenamed({src: dst for src, dst in mapping if src in present})


def prepare_changes(df: DataFrame, entity, *, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows to keyed, cleaned change rows, for batch and stream alike.

    In order: strings cleaned, columns renamed to silver names, the entity surrogate and the
    foreign surrogates hashed from the ids, technical columns dropped (``_ingest_ts`` stays).
    Columns come out as surrogates, mapped columns in mapping order, unmapped source
    columns, ``_ingest_ts``, then any ``keep`` columns (used for tiebreaks).
    """
    cleaned = clean_strings(df)
    renamed = rename_columns(cleaned, entity.mapping)
    silver = dict(entity.mapping)
    key_cols = [F.col(silver[c]) for c in entity.business_key]
    rk = surrogate(*key_cols).alias(entity.rk)
    fks = [foreign_surrogate(F.col(silver.get(src, src))).alias(name) for name, src in entity.foreign_keys]
    mapped = [dst for src, dst in entity.mapping if dst in renamed.columns]
    skip = set(mapped) | set(TECHNICAL_COLUMNS) | {INGEST_TS} | set(keep)
    unmapped = [c for c in renamed.columns if c not in skip]
    extra = [F.col(INGEST_TS)] if INGEST_TS in renamed.columns else []
    return renamed.select(rk, *fks, *mapped, *unmapped, *extra, *[F.col(k) for k in keep])


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str = INGEST_TS,
    *,
    tiebreak: Sequence[str] = (),
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Build versions from change rows.

    Rows of one key with equal ``sequence`` collapse to the one with the greatest
    ``tiebreak`` (an aggregate that combines map-side, so repeated deliveries of a hot key
    shrink before the shuffle). Per key, a row opens a version when it is the first or any
    tracked column differs, NULL equal to NULL, from the previous row. A version takes the
    values and ``sequence`` of its last row, starts at its first row's sequence and ends at
    the next version's start. Tracked columns are all but ``keys``, ``sequence`` and
    ``untracked``. After the collapse a key has at most one row per distinct sequence value
    (one per drop), so each window partition is bounded by the number of drops, not by volume.
    """
    keys = list(keys)
    payload = [c for c in changes.columns if c not in tiebreak]
    if tiebreak:
        one = latest_per_key(changes, keys + [sequence], list(tiebreak)).select(*payload)
    else:
        one = changes.dropDuplicates(keys + [sequence])
    tracked = [c for c in payload if c not in keys and c != sequence and c not in untracked]
    by_key = Window.partitionBy(*keys).orderBy(sequence)
    differs = [~F.col(f"`{c}`").eqNullSafe(F.lag(f"`{c}`").over(by_key)) for c in tracked]
    opens = F.lag(sequence).over(by_key).isNull()
    for d in differs:
        opens = opens | d
    flagged = one.withColumn("_opens", opens.cast("int"))
    versioned = flagged.withColumn(
        "_version", F.sum("_opens").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    rest = [c for c in payload if c not in keys]
    grouped = versioned.groupBy(*keys, "_version").agg(
        F.min(sequence).alias(START_AT),
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), F.col(sequence)).alias("_last"),
    )
    by_start = Window.partitionBy(*keys).orderBy(START_AT)
    history = grouped.withColumn(END_AT, F.lead(START_AT).over(by_start))
    return history.select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.col(f"_last.`{c}`").alias(c) for c in rest],
        START_AT,
        END_AT,
    ).select(*payload, START_AT, END_AT)


def current_view(history: DataFrame, surrogates: Sequence[str], gold: Sequence[tuple[str, str]]) -> DataFrame:
    """Current versions under business names: surrogates first, validity and ingest hidden."""
    present = set(history.columns)
    cols = [F.col(s) for s in surrogates] + [F.col(src).alias(dst) for src, dst in gold if src in present]
    return history.where(F.col(END_AT).isNull()).select(*cols)


def valid_at(history: DataFrame, t: Column | str | _dt.datetime) -> DataFrame:
    """Versions valid at instant ``t``: ``start <= t`` and (``t < end`` or end is NULL)."""
    at = utc_instant(t) if not isinstance(t, Column) else t
    return history.where((F.col(START_AT) <= at) & (F.col(END_AT).isNull() | (at < F.col(END_AT))))


def point_in_time_lookup(
    left: DataFrame,
    history: DataFrame,
    *,
    left_key: str,
    right_key: str,
    event_time: str,
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Attach to each left row the history version valid at its ``event_time``.

    A left outer equi-join on the key with the interval as a residual condition: every left
    row stays, and unmatched rows get NULLs. Fan-out per left row is bounded by the versions
    of its key; adaptive execution splits a left partition that a hot key makes large.
    """
    right = history.select(
        F.col(right_key).alias("_pit_key"),
        F.col(START_AT).alias("_pit_start"),
        F.col(END_AT).alias("_pit_end"),
        *[F.col(src).alias(f"_pit_{dst}") for src, dst in columns],
    )
    cond = (
        (F.col(left_key) == F.col("_pit_key"))
        & (F.col("_pit_start") <= F.col(event_time))
        & (F.col("_pit_end").isNull() | (F.col(event_time) < F.col("_pit_end")))
    )
    joined = left.join(right, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_pit_{dst}").alias(dst) for _, dst in columns])
