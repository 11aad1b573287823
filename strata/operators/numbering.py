"""Row numbers within groups that stay balanced when one group holds much of the data.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one task; a
mass-start race with a tenth of all entries would become one huge sort. Instead:

1. range-partition by ``(group, order)`` so a hot group spreads over several partitions,
   sort within partitions and tag each row with its partition and local index
   (``monotonically_increasing_id`` encodes both);
2. write that tagged frame once to the shared checkpoint folder and read it back, so every
   later read sees the same numbering even after a lost executor;
3. count rows per (partition, group) — a small table of at most groups + partitions rows —
   and turn the counts into per-group offsets with a running sum;
4. join the offsets back: number = offset + local index - first local index + 1.

``order`` must be a total order within the group (end it with a unique id).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

_LOCAL_BITS = 33


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str = "row_number",
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n within each ``group`` in ``order`` (global when ``group`` is empty)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order_cols = _cols(order)
    group_cols = [F.col(g) for g in group]
    sorted_df = df.repartitionByRange(n, *group_cols, *order_cols).sortWithinPartitions(*group_cols, *order_cols)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    ).drop("_mid")
    # Materialize the numbering once in the shared checkpoint folder; the read-back carries no
    # partitioning claims, and every later read sees the same numbers.
    path = f"{checkpoint_root(spark)}/numbering-{uuid.uuid4().hex}"
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    blocks = tagged.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group_cols).orderBy("_pid") if group else Window.orderBy("_pid")
    offsets = blocks.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_cnt")
    offsets = offsets.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_g{i}") for i, g in enumerate(group)], "_first", "_offset"
    )
    join_on = [F.col("_pid") == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_g{i}")) for i, g in enumerate(group)]
    joined = tagged.join(offsets, join_on, "inner")
    number = (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)).cast("long")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], number.alias(name))


def number_rows_small(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """``row_number()`` over a window, for inputs whose groups are known to be small."""
    w = Window.partitionBy(*group).orderBy(*_cols(order)) if group else Window.orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def first_k(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: Column | int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k; ``k`` may be a column."""
    numbered = number_rows(df, group, order, name)
    limit = k if isinstance(k, Column) else F.lit(k)
    return numbered.where(F.col(name) <= limit)
