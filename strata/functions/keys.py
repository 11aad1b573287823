"""Surrogate keys and composite business identifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate(*cols: Column) -> Column:
    """64-bit xxHash (seed 42) of a single or composite business key, as a signed bigint.

    A composite key hashes each column seeded with the hash of the previous ones, which is
    Spark's ``xxhash64`` over several arguments. A NULL in any key column gives NULL: an
    unguarded hash would skip the NULL and collide with other keys.
    """
    not_null = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
    return F.when(not_null, F.xxhash64(*cols))


def foreign_surrogate(col: Column) -> Column:
    """The parent's surrogate derived from the foreign id alone, without a join."""
    return surrogate(col)


def yyyymmdd(date_col: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("long")


def membership_id(member_id: Column, start: Column) -> Column:
    """``member_id * 10^8 + yyyymmdd(start)``: one id per member and start date."""
    return member_id.cast("long") * F.lit(100_000_000) + yyyymmdd(start)


def payment_id(membership: Column, attempt: Column) -> Column:
    """``membership_id * 10 + attempt``; attempts run 1-9 so ids never collide."""
    return F.when(
        attempt.between(1, 9), membership.cast("long") * F.lit(10) + attempt.cast("long")
    ).otherwise(F.raise_error(F.lit("payment attempt outside 1-9")).cast("long"))


# xxHash64 primes (public constants of the algorithm), for the SQL form below.
XXH_PRIME_1 = 0x9E3779B185EBCA87
XXH_PRIME_2 = 0xC2B2AE3D27D4EB4F
XXH_PRIME_3 = 0x165667B19E3779F9
XXH_PRIME_4 = 0x85EBCA77C2B2AE63
XXH_PRIME_5 = 0x27D4EB2F165667C5


def surrogate_sql_steps(col: str, name: str, seed: int | str = 42) -> list[tuple[str, str]]:
    """Named SQL steps (DuckDB, UHUGEINT arithmetic modulo 2^64) computing :func:`surrogate` of
    one bigint column; the last step is ``name``, a signed bigint, NULL when ``col`` is NULL.

    This is xxHash64 of the 8-byte little-endian value: one 8-byte lane, then the final mix.
    ``seed`` may be a SQL expression: a composite key hashes its next column seeded with the
    hash of the previous ones.
    """
    m = str(2**64)
    p = f"{name}__"

    def mul(a: str, prime: int) -> str:
        return f"(({a}) * CAST({prime} AS UHUGEINT)) % {m}"

    def rotl(a: str, r: int) -> str:
        return f"((({a}) << {r}) | (({a}) >> {64 - r})) % {m}"

    return [
        (f"{p}in", f"CAST((CAST({col} AS HUGEINT) + {m}) % {m} AS UHUGEINT)"),
        (f"{p}h0", f"CAST({(seed + XXH_PRIME_5 + 8) % 2**64} AS UHUGEINT)" if isinstance(seed, int)
         else f"CAST(((CAST({seed} AS HUGEINT) + {m}) % {m} + {XXH_PRIME_5 + 8}) % {m} AS UHUGEINT)"),
        (f"{p}k1", mul(rotl(mul(f"{p}in", XXH_PRIME_2), 31), XXH_PRIME_1)),
        (f"{p}h1", f"xor({p}h0, {p}k1)"),
        (f"{p}h2", f"({mul(rotl(f'{p}h1', 27), XXH_PRIME_1)} + CAST({XXH_PRIME_4} AS UHUGEINT)) % {m}"),
        (f"{p}f1", f"xor({p}h2, {p}h2 >> 33)"),
        (f"{p}f2", mul(f"{p}f1", XXH_PRIME_2)),
        (f"{p}f3", f"xor({p}f2, {p}f2 >> 29)"),
        (f"{p}f4", mul(f"{p}f3", XXH_PRIME_3)),
        (f"{p}f5", f"xor({p}f4, {p}f4 >> 32)"),
        (name, f"CASE WHEN {col} IS NULL THEN NULL WHEN {p}f5 >= {2**63} THEN CAST(CAST({p}f5 AS HUGEINT) - {m} AS BIGINT) "
               f"ELSE CAST({p}f5 AS BIGINT) END"),
    ]
