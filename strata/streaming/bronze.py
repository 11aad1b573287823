"""Incremental bronze ingest from landing folders with Structured Streaming.

The file source reads new Parquet files under ``<landing>/<table>/`` (date and owner
subfolders included, hence ``recursiveFileLookup``) and the checkpoint records which files
were read, so a restart reads only new files and a rerun with no new files does nothing.

Each micro-batch is written by ``foreachBatch`` to its own ``batch=<id>`` folder in overwrite
mode: a retried batch replaces its own output instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.quality import expect_warn, not_null_rules
from strata.operators.schema import utc_timestamps
from strata.sources.export import read_if_present
from strata.sources.ingest import DEFAULT_RUN_TS, add_ingest_columns

ARRIVAL_ORDER = ("file_modified_at", "source_file", "file_row")
BATCH_COL = "batch"


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
    landing_marker: str = "landing/",
) -> DataFrame:
    """Stream every Parquet file under ``path`` with a declared schema.

    Without ``recursiveFileLookup`` a schema-given read of date folders silently returns no
    rows, so it is always set. When the files carry no delivery columns, they come from the
    file metadata: the path from ``landing_marker`` on, the file time and the row index.
    """
    names = set(schema.fieldNames())
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if "source_file" not in names:
        df = df.withColumns(
            {
                "source_file": F.regexp_extract(F.col("_metadata.file_path"), f"({landing_marker}.*)$", 1),
                "file_modified_at": F.col("_metadata.file_modification_time"),
                "file_row": F.col("_metadata.row_index"),
            }
        )
    return utc_timestamps(df)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on ``keys`` (a NULL key counts as one value)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Only the first arriving row per key for the life of ``stream``; a NULL key counts as one value.

    The keys seen so far lie in the stream's state store, so a batch costs as much as its own rows,
    and a restart from the checkpoint knows them all. Within a batch the smallest arrival order
    wins. Every batch touches the keys of its rows; a key is new if this batch's time, which a retry
    keeps, is the first it was seen at. Needs output mode ``update``.
    """
    rows = stream.withColumn("_seen_at", F.current_timestamp())
    firsts = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*stream.columns), F.struct("_seen_at", *ARRIVAL_ORDER)).alias("_row"),
        F.min("_seen_at").alias("_first_seen"),
        F.max("_seen_at").alias("_last_seen"),
    )
    return firsts.where("_first_seen = _last_seen").select("_row.*")


def bronze_stream(stream: DataFrame, rules: Sequence[str], run_ts: str = DEFAULT_RUN_TS, name: str = "bronze") -> DataFrame:
    """Landing rows with ingest columns and observed not-null counts (rows are kept)."""
    stamped = add_ingest_columns(stream, run_ts)
    return expect_warn(stamped, not_null_rules(rules), name)


def run_available_now(df: DataFrame, sink, checkpoint: str, name: str | None = None, output_mode: str = "append") -> list[dict]:
    """Process everything available now through ``sink`` and stop; returns batch progress."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return [p for p in q.recentProgress]


def ingest(
    spark: SparkSession,
    landing_table_dir: str,
    bronze_dir: str,
    checkpoint: str,
    schema: StructType,
    keys: Sequence[str],
    *,
    mode: str = "all",
    rules: Sequence[str] = (),
    run_ts: str = DEFAULT_RUN_TS,
    max_files_per_trigger: int | None = None,
) -> list[dict]:
    """One availableNow run of bronze ingest for one table.

    ``mode='all'`` appends every delivered row (the log). ``mode='first'`` keeps the first arriving
    row per key for the life of the table.
    """
    if mode not in ("all", "first"):
        raise ValueError(f"unknown bronze mode {mode!r}")
    stream = read_landing_stream(spark, landing_table_dir, schema, max_files_per_trigger=max_files_per_trigger)
    stream = bronze_stream(stream, rules or keys, run_ts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, bronze_dir, batch_id)

    if mode == "first":
        return run_available_now(first_arrivals(stream, keys), sink, checkpoint, output_mode="update")
    return run_available_now(stream, sink, checkpoint)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame | None:
    df = read_if_present(spark, bronze_dir)
    return None if df is None else df.drop(BATCH_COL)


def observed_counts(progress: list[dict], name: str = "bronze") -> dict[str, int]:
    """Sum the observed not-null metrics over the batches of one run."""
    totals: dict[str, int] = {}
    for p in progress:
        metrics = (p.get("observedMetrics") or {}).get(name) or {}
        for k, v in metrics.items():
            totals[k] = totals.get(k, 0) + int(v)
    return totals


def latest_per_day(bronze: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily dedup view of a bronze log: one row per key and ingest date, latest arrival wins."""
    from strata.operators.latest import latest_per_key

    return latest_per_key(bronze, [*keys, "_ingest_date"], list(ARRIVAL_ORDER))
