"""Data-quality expectations: soft counts that keep rows, and hard checks that stop a job.

Rules are named boolean expressions that must hold for every row. A NULL predicate counts
as a violation. Checks run as one aggregate over all rules, as their own action before any
write: inline guards are unsafe because the optimizer may prune or reorder them away.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class ExpectationFailed(RuntimeError):
    """A hard check found violations; the message names every failed rule."""

    def __init__(self, failed: Mapping[str, int]):
        self.failed = dict(failed)
        listing = ", ".join(f"{rule} ({n} rows)" for rule, n in self.failed.items())
        super().__init__(f"expectations failed: {listing}")


def not_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    """``'<column> not null'`` rules for key columns."""
    return {f"{c} not null": F.col(f"`{c}`").isNotNull() for c in columns}


def _violated(pred: Column) -> Column:
    return ~F.coalesce(pred, F.lit(False))


def violation_counts(df: DataFrame, rules: Mapping[str, Column], label_cols: Mapping[str, str] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``rows`` (all rows) and ``violations``, plus label columns.

    A single aggregate computes every rule, so the scan runs once; rows are never dropped.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_violated(pred)).alias(f"_r{i}") for i, pred in enumerate(rules.values())
    ]
    counted = df.agg(*aggs)
    labels = [F.lit(v).alias(k) for k, v in (label_cols or {}).items()]
    per_rule = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, name in enumerate(rules)])
    ).alias("_x")
    return counted.select(*labels, F.col("_rows").alias("rows"), per_rule).select(
        *[F.col(k) for k in (label_cols or {})], "_x.rule", "rows", "_x.violations"
    )


def expect_warn(df: DataFrame, rules: Mapping[str, Column], name: str = "expectations") -> DataFrame:
    """Keep every row and attach violation counts as observed metrics of the query.

    Works on batch and streaming frames; read the counts from the query listener or
    ``Observation`` after the action. The data itself is unchanged.
    """
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(_violated(pred)).alias(rule) for rule, pred in rules.items()
    ]
    return df.observe(name, *metrics)


def expect_or_fail(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, int]:
    """Run every rule as one aggregate; raise :class:`ExpectationFailed` on any violation.

    Call it on the rows about to be written, before the write. Returns the counts, all 0.
    """
    row = df.agg(*[F.count_if(_violated(pred)).alias(f"_r{i}") for i, pred in enumerate(rules.values())]).first()
    counts = {rule: int(row[f"_r{i}"]) for i, rule in enumerate(rules)}
    failed = {rule: n for rule, n in counts.items() if n > 0}
    if failed:
        raise ExpectationFailed(failed)
    return counts


def counts_frame(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small report frame from already-computed counts (one row per rule)."""
    fields = [StructField(n, LongType() if i == len(names) - 1 else StringType()) for i, n in enumerate(names)]
    return spark.createDataFrame(list(rows), StructType(fields))
