"""Exact deduplication that shuffles only the rows that may have a copy.

The first pass enters every text's digest in a Bloom filter that tells cells hit once from cells
hit again. A text all of whose cells were hit again may be repeated; any other is certainly
unique. The second pass sends only possible repeats through a shuffle, which settles them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

_HASHES = 3
_SEGMENT = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of a text after lower-casing A-Z; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256)


def _cells(digests: pa.Array, size: int) -> np.ndarray:
    """The filter cells of every hex digest, one row each: disjoint parts of the digest are independent hashes."""
    if len(digests) == 0:
        return np.zeros((0, _HASHES), np.uint64)
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), ">u8").reshape(len(digests), 4)
    return raw[:, :_HASHES].astype(np.uint64) & np.uint64(size - 1)


def repeat_filter(digests: DataFrame, column: str, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits: the cells that two rows or more have hit, or one row twice."""
    digests = digests.select(column)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, hits = np.unique(_cells(batch.column(0), size), return_counts=True)
            cells = np.sort(np.concatenate([cells, cells[hits > 1]]))
            segments, first = np.unique(cells // np.uint64(_SEGMENT), return_index=True)
            parts = np.split((cells % np.uint64(_SEGMENT)).astype(np.uint32), first[1:]) if len(cells) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments.astype(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())], ["segment", "cells"]
            )

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
        for batch in batches:
            for part in batch.column("cells"):
                cells = np.frombuffer(part.as_buffer(), np.uint32)
                twice = cells[1:][cells[1:] == cells[:-1]]
                again[cells[once[cells]]] = True
                again[twice] = True
                once[cells] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(again).tobytes()])], ["segment", "bits"])

    segments = digests.mapInArrow(place, "segment long, cells binary").groupBy("segment").applyInArrow(merge, "segment long, bits binary")
    bits = np.zeros(max(size, _SEGMENT) // 8, np.uint8)
    for row in segments.toLocalIterator():
        at = row["segment"] * _SEGMENT // 8
        bits[at : at + _SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def repeat_test(digests: DataFrame, column: str, *, max_bits: int = 1 << 28) -> Callable[[Column], Column]:
    """A test of digest columns: false if ``digests`` has that value only once for certain.

    The filter has 16 bits or more a row up to ``max_bits`` (32 MB), which bounds what the driver
    and each executor hold. Beyond that more unique rows pass as possible repeats; none is missed.
    """
    size = min(max_bits, max(_SEGMENT, 1 << int(16 * digests.count()).bit_length()))
    bits = digests.sparkSession.sparkContext.broadcast(repeat_filter(digests, column, size))

    @F.arrow_udf("boolean")
    def possible(values: pa.Array) -> pa.Array:
        cells = _cells(values, size)
        hit = bits.value[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8)
        return pa.array((hit & 1).all(1))

    return possible


def copies(documents: DataFrame) -> DataFrame:
    """For every document, which row of its text stays and how many rows have that text.

    Of equal texts the row with the largest ``doc_id`` stays; of rows equal in both, one. Null and
    empty texts are equal to each other.
    """
    digests = saved(documents.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    marked = digests.withColumn("possible", repeat_test(digests, "text_sha256")("text_sha256"))
    single = marked.where(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # Rows equal in both columns are counted together first, so that exactly one of them is kept.
    rows = marked.where("possible").groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    # Read back from a table, the groups join their rows in a way that lets Spark split a large group over tasks.
    groups = saved(rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")), "copy-groups")
    repeated = (
        rows.join(groups, "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )
    return single.unionByName(repeated)


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text: the one with the largest ``doc_id``.

    Rows that certainly have no copy pass straight through with all their columns.
    """
    digest = text_digest(F.col("text"))
    possible = repeat_test(saved(documents.select(digest.alias("digest")), "digests"), "digest")
    rows = documents.select(F.struct("*").alias("row"), digest.alias("digest")).withColumn("possible", possible("digest"))
    chosen = rows.where("possible").groupBy("digest").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return rows.where(~F.col("possible")).select("row.*").unionByName(chosen.select("row.*"))
