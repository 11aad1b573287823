"""Mutations expressed as DataFrames: upserts, conditional updates, patches, inserts, ids.

Parquet tables cannot be updated in place, so every mutation returns the next state (and,
where useful, the changed rows); callers write the state to a location other than the one
they read. Derive state and changes from the same immutable input so they always agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows


class DuplicateKeyError(ValueError):
    """A merge source holds one key more than once."""


def union_changes(parts: Iterable[DataFrame | None]) -> DataFrame:
    """Union by column name, skipping absent parts and keeping duplicates."""
    present = [p for p in parts if p is not None]
    if not present:
        raise ValueError("no parts to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)


def missing_children(parents: DataFrame, children: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Parent rows that have no child row yet (``left_anti``)."""
    return parents.join(children.select(*([on] if isinstance(on, str) else on)), on, "left_anti")


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key appears in ``keys`` (``left_semi``), instead of a collected IN list."""
    return df.join(keys, on, "left_semi")


def replace_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert without checks: matched target rows are replaced whole, other source rows added.

    Keys compare with ``=``, so a NULL key never matches and such source rows are inserted.
    """
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` and reject a source that repeats a key.

    The duplicate check runs as its own small aggregate before the merge is planned.
    """
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source repeats key {tuple(dup[0][k] for k in keys)}")
    return replace_rows(target, source, keys)


def update_where(df: DataFrame, condition: Column, updates: dict[str, Column], flag: str = "_changed") -> tuple[DataFrame, DataFrame]:
    """Conditional update as one projection: ``(state, changed rows)``.

    Each column in ``updates`` takes its new value where ``condition`` holds. Both results
    come from the same input, so the changed rows match the state exactly.
    """
    cond = F.coalesce(condition, F.lit(False))
    cols = [F.when(cond, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c) for c in df.columns]
    marked = df.select(*cols, cond.alias(flag))
    return marked.drop(flag), marked.where(F.col(flag)).drop(flag)


def patch_rows(target: DataFrame, patches: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Apply per-key patches of ``columns``; only rows that really change are returned, whole.

    Unmatched patches are ignored; a patch equal to the current value (NULL equal to NULL)
    is a no-op.
    """
    p = patches.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(p, list(keys), "inner")
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in columns])
    out = [F.col(f"_new_{c}").alias(c) if c in columns else F.col(c) for c in target.columns]
    return joined.where(differs).select(*out)


def insert_missing(dimension: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add only unseen keys: ``(new dimension, inserted rows)``; candidates deduplicated by key."""
    fresh = candidates.dropDuplicates(list(keys)).join(dimension.select(*keys), list(keys), "left_anti")
    fresh = fresh.select(*dimension.columns)
    return dimension.unionByName(fresh), fresh


def diff_rows(state: DataFrame, patches: DataFrame, keys: Sequence[str], kind: str = "change_kind") -> DataFrame:
    """Classify full-row patches against a state: ``insert``, ``update`` or skipped when equal."""
    cols = [c for c in patches.columns if c not in keys]
    s = state.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_known"))
    joined = patches.join(s, list(keys), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols])
    label = F.when(F.col("_known").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return joined.select(*patches.columns, label.alias(kind)).where(F.col(kind).isNotNull())


def allocate_ids(
    rows: DataFrame,
    order: Sequence[str | Column],
    start: int,
    id_col: str = "id",
) -> DataFrame:
    """Give ``rows`` consecutive ids ``start + 1 .. start + n`` in ``order``.

    Numbering is distributed (see :func:`strata.operators.numbering.number_rows`); ``order``
    must be a total order so a rerun gives the same ids.
    """
    numbered = number_rows(rows, [], order, "_n")
    return numbered.withColumn(id_col, (F.lit(start) + F.col("_n")).cast("long")).drop("_n")
