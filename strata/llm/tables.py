"""Intermediate tables in the cluster's shared folder, and bounded samples of labelled rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

_SEGMENT = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return the table read back.

    Later steps start from the files, so a lost executor costs no recomputation and every reader
    sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, key: Column, max_rows: int, by: str | None = None) -> DataFrame:
    """About ``max_rows`` rows of ``df`` (of each value of ``by``), picked by a hash of ``key``; fewer rows are all kept.

    The picked rows depend on their keys alone, so partitioning and reruns do not change them.
    """
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 20)) / F.lit(1 << 20)
    if by is None:
        return df.where(draw * df.count() < max_rows)
    # Read back from a table, the sizes are known to be few, so that they go to the rows and no row moves.
    sizes = saved(df.groupBy(by).agg(F.count(F.lit(1)).alias("_rows")), "sizes")
    return df.join(sizes, by).where(draw * F.col("_rows") < max_rows).drop("_rows")


class KeyFilter:
    """Tells which keys are certainly not among ``keys``, to drop wide rows before an exact join.

    It looks keys up in a bitmap of at most ``max_bits`` (32 MB), 16 bits a key or more below that. Spark computes
    a key's ``cell``; tasks look cells up with ``hit``.
    """

    def __init__(self, keys: DataFrame, column: str, *, max_bits: int = 1 << 28):
        self._size = min(max_bits, max(_SEGMENT, 1 << int(16 * keys.count()).bit_length()))

        def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(_SEGMENT, bool)
            for batch in batches:
                bits[batch.column("cell").to_numpy() % _SEGMENT] = True
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(bits).tobytes()])], ["segment", "bits"])

        cells = keys.select(self.cell(F.col(column)).alias("cell")).withColumn("segment", F.floor(F.col("cell") / _SEGMENT))
        bitmap = np.zeros(self._size // 8, np.uint8)
        for row in cells.groupBy("segment").applyInArrow(merge, "segment long, bits binary").toLocalIterator():
            at = row["segment"] * _SEGMENT // 8
            bitmap[at : at + _SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
        self._shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def cell(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._size))

    @property
    def hit(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function for use in tasks: for each cell, whether a key may be there."""
        shared = self._shared
        return lambda cells: ((shared.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).astype(bool)
