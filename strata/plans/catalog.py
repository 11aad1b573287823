"""Access to the delivered source tables of the sports model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans.entities import entity
from strata.session import size_tables_unpacked, use_utc
from strata.sources.delivered import current_state, read_delivered
from strata.sources.ingest import DEFAULT_RUN_TS, add_ingest_columns


def delivered(spark: SparkSession, source_dir: str, name: str, *, before=None, through=None) -> DataFrame:
    """Every delivered row of one table, optionally among drops up to a day, conformed to its declared schema."""
    use_utc(spark)
    size_tables_unpacked(spark)
    return read_delivered(spark, source_dir, name, entity(name).schema, before=before, through=through)


def bronze_rows(spark: SparkSession, source_dir: str, name: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Batch form of bronze: every delivered row with its ingest columns."""
    return add_ingest_columns(delivered(spark, source_dir, name), run_ts)


def state(
    spark: SparkSession,
    source_dir: str,
    name: str,
    *,
    before: str | _dt.date | None = None,
    through: str | _dt.date | None = None,
    clean: bool = True,
    columns: list[str] | None = None,
    keep_delivery: bool = False,
) -> DataFrame:
    """The latest delivered row per business key, optionally among drops up to a day.

    ``columns`` limits the state to the key and those columns, read from the scan only.
    """
    e = entity(name)
    return current_state(
        delivered(spark, source_dir, name, before=before, through=through), list(e.business_key), clean=clean, columns=columns,
        keep_delivery=keep_delivery,
    )
