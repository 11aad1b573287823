"""Removes passages that an earlier document already has, by suffix trees over words.

A suffix is a document read from one of its words on. Where two suffixes agree for ``min_words``
words, their tree has a deep inner node, and the passage repeats. Only suffixes that can be in such
a node enter the trees: those whose passage shares its anchor, the least of its hashed phrases,
with another document. Prefixes of as many words as needed split the suffixes into groups that fit
in memory; each group is sorted, which lays its tree out in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import Texts, find_words, hash_runs, hash_words, texts

_PHRASE = 16
_GROUP = 400_000


def _passages(block: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of a block and bounds of its rows; first word, row and anchor of every passage of ``size`` words."""
    words = find_words(block.data, block.bounds)
    codes = hash_words(block.data, words)
    row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(words.bounds))
    phrase = min(_PHRASE, size)
    least, width, wanted = hash_runs(codes, phrase), 1, size - phrase + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(row[size - 1 :] == row[: len(row) - size + 1]) if len(row) >= size else np.zeros(0, np.int64)
    return codes, words.bounds, start, row[start], least[start]


def describe(documents: DataFrame, size: int) -> DataFrame:
    """For every document its word count, the SHA-256 of its words joined by one space, and its passages' anchors."""
    documents = documents.select("doc_id", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                _, bounds, _, row, anchor = _passages(block, size)
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
                offsets = np.searchsorted(row[new], np.arange(len(bounds)))
                digests = [
                    hashlib.sha256(b" ".join(block.data[a:b].tobytes().split())).hexdigest()
                    for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(digests)),
                        pa.array(np.diff(bounds)),
                        pa.array(digests),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(anchor[new].view(np.int64))),
                    ],
                    ["doc_id", "n_words", "words_sha256", "anchors"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(read, f"doc_id {kind}, n_words long, words_sha256 string, anchors array<long>")


def _blocks(documents: DataFrame) -> DataFrame:
    """Documents with repeated anchors in blocks of about 4 MB, each with the anchors of all its rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in texts(batch.column("text")):
                rows = batch.slice(part.first, len(part.bounds) - 1)
                block += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([rows.column("text").to_pylist()], pa.list_(pa.string())),
                        pa.array([np.unique(rows.column("anchors").flatten().to_numpy())], pa.list_(pa.int64())),
                    ],
                    ["block", "doc_id", "text", "anchors"],
                )

    return documents.mapInArrow(gather, "block long, doc_id array<long>, text array<string>, anchors array<long>")


class _Suffixes:
    """The suffixes of one block that may repeat: ``start`` and ``row`` of each, and which of the distinct ones it is."""

    def __init__(self, row: pa.RecordBatch | pa.Table, size: int):
        ids, column, anchors = (pa.array(row.column(c)[0].values) for c in ("doc_id", "text", "anchors"))
        (self.block,) = texts(column, 1 << 62)
        codes, self.bounds, start, at, anchor = _passages(self.block, size)
        likely = np.isin(anchor.view(np.int64), anchors.to_numpy())
        self.start, self.row = start[likely], at[likely]
        self.doc_id = ids.to_numpy()
        self.codes, one, self.which = np.unique(hash_runs(codes, size)[self.start], return_index=True, return_inverse=True)
        self.first_doc = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(self.first_doc, self.which, self.doc_id[self.row])
        # A byte of each word's code stands for the word; the codes of whole passages tell apart what the bytes do not.
        self.letters = (codes >> np.uint64(40)).astype(np.uint8)[self.start[one][:, None] + np.arange(size)]


def _prefixes(blocks: DataFrame, size: int) -> list[bytes]:
    """Prefixes of different lengths that cover all suffixes, none with over ``_GROUP`` of them unless it is a whole passage."""
    done, large = [], [b""]
    for length in range(1, size + 1):

        def count(batches: Iterator[pa.RecordBatch], length=length, large=tuple(large)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    letters = _Suffixes(batch.slice(i, 1), size).letters
                    found, n = np.unique(np.ascontiguousarray(letters[:, :length]).view(f"V{length}").ravel(), return_counts=True)
                    kept = [(f, m) for f, m in zip(map(bytes, found), n.tolist(), strict=True) if f[:-1] in large]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f for f, _ in kept], pa.binary()), pa.array([m for _, m in kept], pa.int64())], ["prefix", "n"]
                    )

        counts = blocks.mapInArrow(count, "prefix binary, n long").groupBy("prefix").agg(F.sum("n").alias("n")).collect()
        done += [bytes(r["prefix"]) for r in counts if r["n"] <= _GROUP or length == size]
        large = [bytes(r["prefix"]) for r in counts if r["n"] > _GROUP]
        if not large:
            break
    return sorted(done)


def earliest(blocks: DataFrame, size: int) -> DataFrame:
    """For every block's distinct suffixes (``place`` in its order) the least document id that has the passage."""
    prefixes = _prefixes(blocks, size)
    # Neighbouring prefixes with few suffixes share a group, as they sort next to each other.
    keys = np.array([p.ljust(size, b"\0") for p in prefixes], f"S{size}")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = _Suffixes(batch.slice(i, 1), size)
                if not len(found.codes):
                    continue
                group = np.searchsorted(keys, found.letters.view(f"S{size}").ravel(), "right") - 1
                order = np.argsort(group, kind="stable")
                names, first = np.unique(group[order], return_index=True)
                parts = [found.letters[order], found.codes[order], found.first_doc[order], order.astype("<u4")]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names),
                        pa.array([batch.column("block")[i].as_py()] * len(names), pa.int64()),
                        *(pa.array([p.tobytes() for p in np.split(a, first[1:])], pa.binary()) for a in parts),
                    ],
                    ["prefix", "block", "letters", "codes", "first_doc", "place"],
                )

    def tree(table: pa.Table) -> pa.Table:
        letters, codes, doc = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("letters", f"S{size}"), ("codes", "<u8"), ("first_doc", "<i8"))
        )
        order = np.lexsort((codes, letters))
        # Neighbours that agree in all letters and in the passage's code are leaves of one node at depth ``size``.
        deep = (letters[order][1:] == letters[order][:-1]) & (codes[order][1:] == codes[order][:-1])
        node = np.append(0, np.cumsum(~deep))[: len(order)]
        least = np.minimum.reduceat(doc[order], np.flatnonzero(np.append(True, ~deep)))
        answer = np.empty(len(order), "<i8")
        answer[order] = least[node]
        cuts = np.cumsum([len(v.as_buffer()) // 8 for v in table.column("codes")])[:-1]
        return pa.table(
            {
                "block": table.column("block"),
                "place": table.column("place"),
                "least": pa.array([a.tobytes() for a in np.split(answer, cuts)], pa.binary()),
            }
        )

    dealt = blocks.mapInArrow(deal, "prefix long, block long, letters binary, codes binary, first_doc binary, place binary")
    return dealt.groupBy("prefix").applyInArrow(tree, "block long, place binary, least binary")


def repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Which words of every document stand in a passage of ``min_words`` words that a document with a smaller id has.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of words, the end exclusive) and
    ``kept_sha256`` of the other words joined by one space. Documents are compared as given, not as
    left after removal. A null text has no words; rows with the same id never remove each other's words.
    """
    size = min_words
    described = saved(describe(documents, size), "passage-anchors")
    # Texts of equal words are settled as a whole: the one with the smallest id stands for all.
    firsts = saved(described.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id")), "first-texts")
    described = described.join(firsts, "words_sha256").withColumn("copy", F.col("doc_id") > F.col("first_id"))
    anchors = saved(described.where(~F.col("copy")).select("doc_id", F.explode("anchors").alias("anchor")), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = saved(shared.select("anchor"), "shared-anchors")
    likely = saved(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "likely-documents")
    blocks = saved(_blocks(documents.select("doc_id", "text").join(likely, "doc_id")), "passage-blocks")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _Suffixes(left, size)
        least = np.empty(len(found.codes), np.int64)
        for place, part in zip(right.column("place"), right.column("least"), strict=True):
            least[np.frombuffer(place.as_buffer(), "<u4")] = np.frombuffer(part.as_buffer(), "<i8")
        repeats = found.start[least[found.which] < found.doc_id[found.row]]
        edges = np.zeros(found.bounds[-1] + 1, np.int64)
        np.add.at(edges, repeats, 1)
        np.add.at(edges, repeats + size, -1)
        gone = np.cumsum(edges)[:-1] > 0
        removed, ranges, digests = [], [], []
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            words = found.block.data[found.block.bounds[i] : found.block.bounds[i + 1]].tobytes().split()
            out = gone[a:b]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))
            ranges.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
            removed.append(int(out.sum()))
            digests.append(hashlib.sha256(b" ".join([w for w, o in zip(words, out.tolist(), strict=True) if not o])).hexdigest())
        return pa.table(
            {
                "doc_id": found.doc_id,
                "n_words": np.diff(found.bounds),
                "n_removed": removed,
                "removed": pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept_sha256": digests,
            }
        )

    ranges = "array<struct<start:long,end:long>>"
    judged = blocks.groupBy("block").cogroup(earliest(blocks, size).groupBy("block")).applyInArrow(
        cut, f"doc_id long, n_words long, n_removed long, removed {ranges}, kept_sha256 string"
    )
    whole = F.col("copy") & (F.col("n_words") >= size)
    others = described.join(likely.select(F.col("doc_id").alias("_id")), F.col("doc_id") == F.col("_id"), "left").where(F.col("copy") | F.col("_id").isNull())
    return judged.unionByName(
        others.select(
            "doc_id",
            "n_words",
            F.when(whole, F.col("n_words")).otherwise(0).alias("n_removed"),
            F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))).otherwise(F.array().cast(ranges)).alias("removed"),
            F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.col("words_sha256")).alias("kept_sha256"),
        )
    )
