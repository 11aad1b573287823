"""Schema conformance: order, cast and complete columns to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType


class MissingColumnsError(ValueError):
    """Raised before any Spark job when required columns are absent."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail, naming every missing column, when ``df`` lacks any of ``required``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def conform_schema(
    df: DataFrame,
    schema: StructType,
    *,
    alternatives: Mapping[str, Iterable[str]] | None = None,
    defaults: Mapping[str, object] | None = None,
    required: Iterable[str] = (),
    lost: str | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema``: order, cast, rename alternatives, fill the rest.

    A target column is taken from the first present name among itself and its
    ``alternatives`` (``street`` for ``street_address``); otherwise it is the ``defaults``
    value or a typed NULL. Casts use ``try_cast`` so dirty values become NULL instead of
    failing the job; a column named ``lost`` then lists, for each row, the columns whose value
    went that way. Columns outside the schema are dropped.
    """
    alternatives = alternatives or {}
    defaults = defaults or {}
    present = set(df.columns)
    resolved: dict[str, str] = {}
    for f in schema.fields:
        for name in (f.name, *alternatives.get(f.name, ())):
            if name in present:
                resolved[f.name] = name
                break
    missing = [c for c in required if c not in resolved]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in resolved:
            cols.append(F.col(f"`{resolved[f.name]}`").try_cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if lost is not None:
        failed = [
            F.when(F.col(f"`{resolved[f.name]}`").isNotNull() & F.col(f"`{resolved[f.name]}`").try_cast(f.dataType).isNull(), F.lit(f.name))
            for f in schema.fields if f.name in resolved
        ]
        cols.append(F.array_compact(F.array(*failed)).alias(lost))
    return df.select(*cols)


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Turn ``timestamp_ntz`` columns (UTC wall times) into ``timestamp`` instants."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            c = ntz_as_utc(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def ntz_as_utc(c):
    """A ``timestamp_ntz`` wall time read as UTC, whatever the session time zone."""
    seconds = F.date_part(F.lit("SECOND"), c)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
    )


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with plain casts (types must be compatible)."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


__all__ = ["MissingColumnsError", "cast_to", "conform_schema", "require_columns", "utc_timestamps", "TimestampType"]
