"""Repeatable uniform draws keyed by seed, purpose and row key.

``u = (v + 0.5) / 2^52`` where ``v`` is the integer value of the first 13 hex digits of the
MD5 of ``'<seed>|<purpose>|<key>'``. The value depends only on the row's key, so a sample or
a decision never changes with partitioning, row order or retries, unlike ``rand(seed)``.
The same expression is easy to repeat in SQL engines that have ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_52 = float(2**52)


def draw(purpose: str, key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A uniform double in (0, 1) for ``key`` under ``purpose`` and ``seed``.

    ``key`` is written as text: integers in plain decimal, strings as they are.
    """
    text = F.concat(F.lit(f"{seed}|{purpose}|"), key.cast("string"))
    v = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (v + F.lit(0.5)) / F.lit(TWO_POW_52)


def draw_sql(purpose: str, key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same draw as a DuckDB SQL expression, for oracle queries."""
    return (
        f"((('0x' || substr(md5('{seed}|{purpose}|' || CAST({key_sql} AS VARCHAR)), 1, 13))::UBIGINT::DOUBLE"
        f" + 0.5) / {TWO_POW_52!r})"
    )
