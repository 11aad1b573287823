"""Near-duplicate documents by 64-bit fingerprints (SimHash) that differ in few bits.

Fingerprints that differ in at most four bits share at least four of their eight bytes, each in its
place. An inverted index lists the fingerprints by place and byte. Within a list the shared bytes of
every pair are tallied, pairs that reach four are kept, and their differing bits counted. A list that
is too long is split by a second shared byte, and so on. After four shared bytes the other four are cut
into eight halves, of which again four must be equal. So lists stay short however many fingerprints
are alike, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components, join_groups, least_of_group
from strata.llm.tables import saved
from strata.llm.words import find_words, lower_ascii, texts

SHARED_BYTES = 4
_LIST_ROWS = 4096
_CHUNK = 1 << 16


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The 64-bit hash (XXH64, seed 42) of every run of ``size`` words joined by single spaces; of all words if there are fewer."""
    words = text.split()
    size = min(size, len(words))
    joined = b" ".join(words)
    end = np.cumsum([len(word) + 1 for word in words]) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    runs = zip(start[: len(words) - size + 1].tolist(), end[size - 1 :].tolist(), strict=True)
    return np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in runs), np.uint64)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; a bit is set if more than half of the shingle hashes have it.

    Shingles count as often as they occur. A null text, or one without words, has the fingerprint 0.
    """
    documents = documents.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                data = lower_ascii(block.data)
                words = find_words(data, block.bounds)
                signs = np.zeros((len(block.bounds) - 1, 8), np.uint8)
                for row, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    ones, n = np.zeros(64, np.int64), 0
                    for low in range(first, max(last - shingle_words, first) + 1 if last > first else first, _CHUNK):
                        high = min(low + _CHUNK + shingle_words - 1, last)
                        hashes = _shingle_hashes(data[words.start[low] : words.end[high - 1]].tobytes(), shingle_words)
                        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                        n += len(hashes)
                    signs[row] = np.packbits(2 * ones > n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(signs)), pa.array(signs.view(">i8")[:, 0].astype(np.int64))],
                    ["doc_id", "fingerprint"],
                )

    return documents.mapInArrow(sign, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _unit(width: int, at: Column) -> Column:
    """The unit of ``width`` bits at a place of ``rest``."""
    return F.call_function("shiftrightunsigned", F.col("rest"), at * width).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _enter(rows: DataFrame, level: int) -> DataFrame:
    """Enter every row of the lists of one level in those of the next, once for each further unit that may be shared.

    A row knows the units it shares already (``used``) and the bits they are taken from (``rest``).
    Units are bytes first, and after every four shared ones half as wide.
    """
    step, width = level % SHARED_BYTES, 8 >> level // SHARED_BYTES
    if level and step == 0:
        # The four units that are not known to be shared move together.
        rest = F.aggregate(
            F.filter(F.sequence(F.lit(0), F.lit(7)), lambda i: F.col("used").bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) == 0),
            F.lit(0).cast("long"),
            lambda bits, i: F.shiftleft(bits, 2 * width).bitwiseOR(_unit(2 * width, i)),
        )
        rows = rows.withColumn("rest", rest).withColumn("used", F.lit(0))
    # Of four shared units in ascending order, the next one leaves room for those still to come.
    further = F.filter(F.sequence(F.lit(0), F.lit(8 - SHARED_BYTES + step)), lambda i: F.call_function("shiftright", F.col("used"), i) == 0)
    at = F.col("at")
    return rows.withColumn("at", F.explode(further)).select(
        "node",
        "bits",
        "rest",
        F.col("used").bitwiseOR(F.call_function("shiftleft", F.lit(1), at)).alias("used"),
        F.xxhash64("list", at, _unit(width, at)).alias("list"),
    )


def _near_in_lists(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all nodes of one list within ``max_bits`` of each other, directly or through others."""

    def judge(lists: np.ndarray, nodes: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        end = np.searchsorted(lists, lists, "right")
        group, left, step = np.arange(len(nodes)), np.arange(len(nodes)), 1
        while len(left := left[left + step < end[left]]):
            differing = bits[left] ^ bits[left + step]
            candidate = (differing[:, None].view(np.uint8) == 0).sum(1) >= SHARED_BYTES
            near = left[candidate][np.bitwise_count(differing[candidate]) <= max_bits]
            join_groups(group, near, near + step)
            step += 1
        least = least_of_group(group, nodes)
        linked = least < nodes
        return pa.RecordBatch.from_arrays([pa.array(least[linked]), pa.array(nodes[linked])], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("list", "node", "bits")]
            held = [np.concatenate([h, c.view(h.dtype)]) for h, c in zip(held, columns, strict=True)]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            yield judge(*(h[:whole] for h in held))
            held = [h[whole:] for h in held]
        yield judge(*held)

    ordered = rows.select("list", "node", "bits").repartition("list").sortWithinPartitions("list")
    return ordered.mapInArrow(walk, "a long, b long")


def near_fingerprints(nodes: DataFrame, *, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all ``nodes`` whose ``fingerprint`` differs in at most ``max_bits`` (up to 4) bits.

    ``nodes`` has one row for each fingerprint, with a ``node`` number. Links join nodes that are near each
    other directly or through others; not every near pair has a link of its own.
    """
    if not 0 <= max_bits <= 8 - SHARED_BYTES:
        raise ValueError(f"max_bits must be from 0 to {8 - SHARED_BYTES}")
    count = nodes.count()
    bits = F.col("fingerprint")
    rows = nodes.select("node", bits.alias("bits"), bits.alias("rest"), F.lit(0).alias("used"), F.lit(0).cast("long").alias("list"))
    found, level = [], 0
    while True:
        rows, level = _enter(rows, level), level + 1
        if count >> 8 * level > _LIST_ROWS:
            continue  # the average list is too long, so all go on
        rows = saved(rows, "fingerprint-lists")
        long = saved(rows.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _LIST_ROWS).select("list"), "long-lists")
        if long.isEmpty():
            found.append(_near_in_lists(rows, max_bits))
            return saved(reduce(DataFrame.unionByName, found).distinct(), "fingerprint-links")
        found.append(_near_in_lists(rows.join(long, "list", "left_anti"), max_bits))
        rows = rows.join(long, "list")


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, max_bits: int = 4) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits, directly or through others.

    Returns for every row of ``documents``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of its group. Texts are taken with A-Z in lower case, as runs of ``shingle_words`` words.
    Texts without words share the fingerprint 0, which is linked like any other. A row without an id
    belongs to the group of its fingerprint.
    """
    signed = saved(fingerprints(documents, shingle_words), "fingerprints")
    # Texts of one fingerprint are one node of the graph, named by their smallest id.
    nodes = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")), "fingerprint-nodes")
    group = connected_components(near_fingerprints(nodes.where("node IS NOT NULL"), max_bits=max_bits))
    named = nodes.join(group, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Read back from a table, the names join their rows in a way that lets Spark split a large group over tasks.
    return signed.join(saved(named, "fingerprint-groups"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
