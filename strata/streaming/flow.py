"""The medallion flow of one entity: landing -> bronze -> silver history -> gold view.

Two ``availableNow`` streaming queries and one batch step per entity:

1. bronze: landing files -> ingest columns -> observed not-null counts -> bronze log;
2. silver: bronze log (as a stream) -> prepared change rows -> hard key check, then the
   incremental history of the keys each batch touched (see :mod:`strata.streaming.incremental`);
3. gold: the current versions under business names, materialized (replaced) each update.

The layout under ``root`` is ``bronze/<name>``, ``silver/<name>`` (``log``, ``history`` and
the materialized ``table``), ``gold/<name>``, ``quality/<name>`` and ``_checkpoints/...``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from strata.operators.history import INGEST_TS, current_view, prepare_changes, scd2_history
from strata.operators.quality import expect_or_fail, not_null_rules, violation_counts
from strata.sources.ingest import DEFAULT_RUN_TS
from strata.streaming.bronze import ARRIVAL_ORDER, ingest, read_bronze, run_available_now
from strata.streaming.incremental import IncrementalHistory, current_history

TIEBREAK = list(ARRIVAL_ORDER)
INGEST_FIELDS = [StructField("_ingest_ts", TimestampType()), StructField("_ingest_date", DateType()), StructField("_source_file", StringType())]


@dataclass(frozen=True)
class FlowLayout:
    root: str

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def silver_table(self, name: str) -> str:
        return f"{self.root}/silver/{name}/table"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quality(self, name: str) -> str:
        return f"{self.root}/quality/{name}"

    def checkpoint(self, stage: str, name: str) -> str:
        return f"{self.root}/_checkpoints/{stage}/{name}"


def bronze_schema(entity) -> StructType:
    return StructType(entity.schema.fields + INGEST_FIELDS)


def bronze_stage(spark: SparkSession, entity, landing_root: str, layout: FlowLayout, *, mode: str = "all",
                 run_ts: str = DEFAULT_RUN_TS, max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Ingest new landing files of ``entity``; write its soft not-null report; return bronze."""
    ingest(
        spark, f"{landing_root}/{entity.name}", layout.bronze(entity.name), layout.checkpoint("bronze", entity.name),
        entity.schema, list(entity.business_key), mode=mode, rules=list(entity.rules), run_ts=run_ts,
        max_files_per_trigger=max_files_per_trigger,
    )
    bronze = read_bronze(spark, layout.bronze(entity.name))
    if bronze is not None:
        report = violation_counts(bronze, not_null_rules(list(entity.rules)), {"table_name": entity.name})
        report.write.mode("overwrite").parquet(layout.quality(entity.name))
    return bronze


def check_keys(entity):
    rules = not_null_rules(list(entity.silver_key))

    def check(batch: DataFrame) -> None:
        expect_or_fail(batch, rules)

    return check


def silver_stage(spark: SparkSession, entity, layout: FlowLayout) -> DataFrame | None:
    """Prepare new bronze rows, check keys, and rebuild the history of touched keys."""
    stream = (
        spark.readStream.schema(bronze_schema(entity)).option("recursiveFileLookup", "true").parquet(layout.bronze(entity.name))
    )
    prepared = prepare_changes(stream, entity, keep=TIEBREAK)
    sink = IncrementalHistory(
        layout.silver(entity.name),
        [entity.rk],
        lambda rows: scd2_history(rows, [entity.rk], INGEST_TS, tiebreak=TIEBREAK),
        check=check_keys(entity),
    )
    run_available_now(prepared, sink, layout.checkpoint("silver", entity.name))
    history = current_history(spark, sink.history_dir, [entity.rk])
    if history is None:
        return None
    history.write.mode("overwrite").parquet(layout.silver_table(entity.name))
    return spark.read.parquet(layout.silver_table(entity.name))


def gold_stage(spark: SparkSession, entity, layout: FlowLayout, history: DataFrame | None) -> DataFrame | None:
    if history is None:
        return None
    view = current_view(history, entity.surrogate_columns, entity.gold)
    view.write.mode("overwrite").parquet(layout.gold(entity.name))
    return spark.read.parquet(layout.gold(entity.name))


def run_flow(spark: SparkSession, entity, landing_root: str, root: str, *, run_ts: str = DEFAULT_RUN_TS,
             max_files_per_trigger: int | None = None) -> DataFrame | None:
    """One update of one entity; returns the silver history."""
    layout = FlowLayout(root.rstrip("/"))
    bronze_stage(spark, entity, landing_root, layout, run_ts=run_ts, max_files_per_trigger=max_files_per_trigger)
    history = silver_stage(spark, entity, layout)
    gold_stage(spark, entity, layout, history)
    return history


def hard_check_all(spark: SparkSession, entities, layout: FlowLayout) -> None:
    """Check every entity's prepared bronze rows before any silver write of the update."""
    from strata.operators.quality import ExpectationFailed

    failed: dict[str, int] = {}
    for e in entities:
        bronze = read_bronze(spark, layout.bronze(e.name))
        if bronze is None:
            continue
        try:
            expect_or_fail(prepare_changes(bronze, e), not_null_rules(list(e.silver_key)))
        except ExpectationFailed as err:
            failed.update({f"{e.name}: {k}": v for k, v in err.failed.items()})
    if failed:
        raise ExpectationFailed(failed)


def full_update(spark: SparkSession, silver_entities, bronze_only, landing_root: str, root: str, *,
                run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Update every dataset in dependency order; one row per (layer, dataset) with its rows.

    ``bronze_only`` holds ``(entity, mode)`` pairs that have no silver form. All hard checks
    run after bronze and before the first silver write, so a failure leaves silver and gold
    as they were.
    """
    layout = FlowLayout(root.rstrip("/"))
    counts = []
    for e in silver_entities:
        b = bronze_stage(spark, e, landing_root, layout, run_ts=run_ts)
        counts.append(("bronze", e.name, 0 if b is None else b.count()))
    for e, mode in bronze_only:
        b = bronze_stage(spark, e, landing_root, layout, mode=mode, run_ts=run_ts)
        counts.append(("bronze", e.name, 0 if b is None else b.count()))
    hard_check_all(spark, silver_entities, layout)
    for e in silver_entities:
        h = silver_stage(spark, e, layout)
        g = gold_stage(spark, e, layout, h)
        counts.append(("silver", e.name, 0 if h is None else h.count()))
        counts.append(("gold", e.name, 0 if g is None else g.count()))
    return spark.createDataFrame(counts, "layer string, dataset string, rows bigint").withColumn("rows", F.col("rows").cast("long"))
