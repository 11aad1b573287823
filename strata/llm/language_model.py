"""Scores texts with a hashed maximum-entropy language model trained on the corpus itself.

A word's probability is that of its class, times that of its group within the class, times its own
share of the group.

- Class: a softmax over hashed features of the three classes before it, single, in pairs, and in
  pairs with a gap. Gradient steps that Spark computes over all training text fit the weights.
- Group: two softmaxes over word features, one of the previous word and one that skips it and looks
  at the word before. They are mixed with the group's plain share. Their features lie in a hashed
  table that grows with the corpus. Each task fits one slice of it.
- Share: from exact counts.

Documents are encoded once into blocks of word numbers. Each block sends its different words and
word pairs, not its text, to be counted with those of the other blocks, and gets the results back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import Words, find_words, hash_words, lower_ascii, mix, texts

CLASSES = 32
GROUPS = 64
FEATURES = 4096
#: Parts of the plain share, the previous word and the word before it in a group's probability.
MIXTURE = (0.2, 0.5, 0.3)
_BLOCK_BYTES = 12 << 20
_BUCKET_WORDS = 500_000
_BUCKET_PAIRS = 2_000_000
_SLICES = 64
_END = np.uint64(0x5DEECE66D1234567)
_END_CLASS = 0


def _word_classes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A word's class: a hash of its last two bytes before a punctuation mark. Class 0 is the end of a text."""
    end = end - (np.isin(data[end - 1], list(b".,;:!?")) & (end - start > 1))
    last = data[end - 1].astype(np.uint64)
    before = np.where(end - start > 1, data[np.maximum(end - 2, 0)], 0).astype(np.uint64)
    return (mix((last << np.uint64(8)) | before) % np.uint64(CLASSES - 1)).astype(np.uint8) + 1


def _packed(values: np.ndarray) -> bytes:
    """Compress whole numbers or halves; equal bytes of neighbours stand together, which suits sorted and small numbers."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(planes.ravel()).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: str, row: int = 0) -> np.ndarray:
    data = column[row].as_buffer()
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def encode(documents: DataFrame, held_out: Column) -> DataFrame:
    """Blocks of documents as word numbers, with each block's different words and their counts in training text."""
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in texts(batch.column("text"), _BLOCK_BYTES):
                data = lower_ascii(part.data)
                found = find_words(data, part.bounds)
                codes = np.insert(hash_words(data, found), found.bounds[1:], _END)
                rows = batch.slice(part.first, len(part.bounds) - 1)
                length = np.diff(found.bounds) + 1
                keys, one, words = np.unique(codes, return_index=True, return_inverse=True)
                # Where a key is a word, its place among the words is its place among the codes less the ends before.
                row = np.searchsorted(np.cumsum(length), one, "right")
                real = keys != _END
                classes = np.full(len(keys), _END_CLASS, np.uint8)
                at = (one - row)[real]
                classes[real] = _word_classes(data, found.start[at], found.end[at])
                trains = np.repeat(~rows.column("held_out").to_numpy(zero_copy_only=False), length)
                counts = np.bincount(words[trains], minlength=len(keys))
                block += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        *(pa.array([rows.column(c).to_pylist()], pa.list_(rows.column(c).type)) for c in ("doc_id", "held_out")),
                        *(
                            pa.array([a], pa.binary())
                            for a in (length.astype("<i8").tobytes(), _packed(words.astype("<u4")), keys.tobytes(), classes.tobytes(), counts.astype("<u4").tobytes())
                        ),
                    ],
                    ["block", "doc_id", "held_out", "length", "words", "keys", "classes", "counts"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        pack,
        f"block long, doc_id array<{kind}>, held_out array<boolean>, length binary, words binary, keys binary, classes binary, counts binary",
    )


def _array(column: pa.ChunkedArray | pa.Array, kind: str, row: int = 0) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def _cells(keys: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Class and group of every word as one number; the group is a hash of the word."""
    return classes.astype(np.int64) * GROUPS + (keys % np.uint64(GROUPS)).astype(np.int64)


def word_totals(blocks: DataFrame) -> DataFrame:
    """The corpus count of every block's words: ``totals`` for the keys in each ``bucket`` of a ``block``.

    Each bucket also gives one row with no block, whose ``tokens`` and ``kinds`` are sums by class and group. A
    bucket covers an equal part of the range of keys, about ``_BUCKET_WORDS`` words of all blocks.
    """
    words = blocks.agg(F.sum(F.octet_length("keys")) / 8).first()[0] or 0
    bits = max(0, int(words // _BUCKET_WORDS).bit_length())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys = _array(batch.column("keys"), "<u8", i)
                bucket = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                names, first = np.unique(bucket, return_index=True)
                cuts = [keys, _array(batch.column("classes"), "u1", i), _array(batch.column("counts"), "<u4", i)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names),
                        pa.array([batch.column("block")[i].as_py()] * len(names), pa.int64()),
                        *(pa.array([p.tobytes() for p in np.split(a, first[1:])], pa.binary()) for a in cuts),
                    ],
                    ["bucket", "block", "keys", "classes", "counts"],
                )

    def total(key: tuple, table: pa.Table) -> pa.Table:
        keys, classes, counts = (
            np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(c)])
            for c, kind in (("keys", "<u8"), ("classes", "u1"), ("counts", "<u4"))
        )
        _, one, which = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.bincount(which, counts)
        answers = np.split(sums[which].astype("<u8"), np.cumsum([len(v.as_buffer()) // 8 for v in table.column("keys")])[:-1])
        cells = _cells(keys[one], classes[one])
        tokens = np.bincount(cells, sums, minlength=CLASSES * GROUPS)
        kinds = np.bincount(cells, sums > 0, minlength=CLASSES * GROUPS)
        n, sums_type = len(answers), pa.list_(pa.float64())
        return pa.table(
            {
                "block": pa.concat_arrays([*table.column("block").chunks, pa.array([None], pa.int64())]),
                "bucket": pa.array([key[0].as_py()] * (n + 1), pa.int64()),
                "totals": pa.array([*(a.tobytes() for a in answers), None], pa.binary()),
                "tokens": pa.array([*[None] * n, tokens], sums_type),
                "kinds": pa.array([*[None] * n, kinds], sums_type),
            }
        )

    parts = blocks.select("block", "keys", "classes", "counts").mapInArrow(
        split, "bucket long, block long, keys binary, classes binary, counts binary"
    )
    return parts.groupBy("bucket").applyInArrow(
        total, "block long, bucket long, totals binary, tokens array<double>, kinds array<double>"
    )


def cell_sums(totals: DataFrame) -> np.ndarray:
    """Tokens and different words of the training text by class and group, from ``word_totals``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CLASSES * GROUPS))
        for batch in batches:
            for i, column in enumerate(("tokens", "kinds")):
                sums[i] += batch.column(column).flatten().to_numpy().reshape(-1, CLASSES * GROUPS).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.shape[1])), *map(pa.array, sums)], ["cell", "tokens", "kinds"])

    parts = totals.where("block IS NULL").select("tokens", "kinds").mapInArrow(add, "cell long, tokens double, kinds double")
    sums = np.zeros((2, CLASSES * GROUPS))
    for row in parts.groupBy("cell").agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).collect():
        sums[:, row["cell"]] = row["tokens"], row["kinds"]
    return sums


def _pairs(length: np.ndarray, words: np.ndarray, keys: np.ndarray, cells: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
    """The different features of a block that tie a word to the one ``back`` places before, and every token's place among them.

    A feature's high bits are a hash of the earlier word and the later one's class, its last 11 the
    later one's class and group. Before the start of a text stands its end.
    """
    place = np.arange(len(words)) - np.repeat(np.cumsum(length) - length, length)
    earlier = np.full(len(words), _END)
    earlier[back:] = np.where(place[back:] >= back, keys[words[:-back]], _END)
    later = cells[words].astype(np.uint64)
    context = mix(earlier + (later // np.uint64(GROUPS) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return np.unique((context & ~np.uint64(CLASSES * GROUPS - 1)) | later, return_inverse=True)


def _fit_groups(features: np.ndarray, counts: np.ndarray, shares: np.ndarray, steps: int = 4, penalty: float = 0.75) -> np.ndarray:
    """Natural logarithm of how much likelier each feature makes its group than the group's ``shares`` say.

    The features of one context are the weights of a softmax over the groups of a class. Each step
    moves them by the logarithm of observed over expected counts, relative to the groups without a
    weight. An absolute ``penalty`` comes off every count, and groups that it leaves no likelier
    than their share lose their weight. ``features`` are sorted.
    """
    first = np.flatnonzero(np.diff(features // GROUPS, prepend=-1))
    size = np.diff(first, append=len(features))

    def sums(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(values, first), size)

    total, share = sums(counts), shares[features % (CLASSES * GROUPS)]
    weights, norm, weighted = np.zeros(len(features)), np.ones(len(features)), counts > 0
    for _ in range(steps):
        observed = np.where(weighted, counts - penalty, 0)
        rest = 1 - sums(share * weighted)
        others = np.where(rest > 1e-9, (total - sums(observed)) * norm / np.maximum(total * rest, 1e-9), 1)
        expected = total * share * np.exp(weights) / norm
        weights = np.where(weighted, weights + np.log(np.where(weighted, observed / np.maximum(expected, 1e-9), 1) / np.maximum(others, 1e-9)), 0)
        weighted &= weights > 0
        weights = np.where(weighted, weights, 0)
        norm = 1 + sums(share * np.expm1(weights))
    return weights - np.log(norm)


def pair_gains(blocks: DataFrame, tokens: np.ndarray, shares: np.ndarray) -> DataFrame:
    """For every block and ``back`` (1 or 2) the fitted gains of its ``_pairs``, in order of ``bucket``.

    A bucket is a slice of the feature table. Their number follows the ``tokens`` of the training text.
    """
    bits = int(tokens.sum() // _BUCKET_PAIRS).bit_length()
    width = np.uint64(32 - 11)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                length, words = _array(batch.column("length"), "<i8", i), _unpacked(batch.column("words"), "<u4", i)
                keys = _array(batch.column("keys"), "<u8", i)
                cells = _cells(keys, _array(batch.column("classes"), "u1", i))
                trains = np.repeat(~np.array(batch.column("held_out")[i].as_py(), bool), length)
                for back in (1, 2):
                    features, which = _pairs(length, words, keys, cells, back)
                    counts = np.bincount(which[trains], minlength=len(features)).astype("<u4")
                    bucket = (features >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                    # A slice's features need only the bits that follow its own.
                    near = (features << np.uint64(bits) >> (np.uint64(64) - width) << np.uint64(11)) | features % np.uint64(CLASSES * GROUPS)
                    names, first = np.unique(bucket, return_index=True)
                    steps = [np.diff(part, prepend=np.uint32(0)) for part in np.split(near.astype("<u4"), first[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("block")[i].as_py()] * len(names), pa.int64()),
                            pa.array([back] * len(names), pa.int64()),
                            pa.array(names),
                            pa.array([_packed(s) for s in steps], pa.binary()),
                            pa.array([_packed(c) for c in np.split(counts, first[1:])], pa.binary()),
                        ],
                        ["block", "back", "bucket", "features", "counts"],
                    )

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        parts = [np.cumsum(_unpacked(table.column("features"), "<u4", i), dtype=np.uint32) for i in range(len(table))]
        counts = np.concatenate([_unpacked(table.column("counts"), "<u4", i) for i in range(len(table))])
        features, which = np.unique(np.concatenate(parts), return_inverse=True)
        gains = _fit_groups(features.astype(np.int64), np.bincount(which, counts), shares).astype("<f2")[which]
        return table.select(["block", "back", "bucket"]).append_column(
            "gains", pa.array([_packed(g) for g in np.split(gains, np.cumsum([len(p) for p in parts])[:-1])], pa.binary())
        )

    pairs = blocks.select("block", "held_out", "length", "words", "keys", "classes").mapInArrow(
        split, "block long, back long, bucket long, features binary, counts binary"
    )
    return pairs.groupBy("back", "bucket").applyInArrow(fit, "block long, back long, bucket long, gains binary")


def _histories(classes: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For every token, the three classes before it in its document as one number; before the start stands the end class."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(length) - length, length)
    history = np.zeros(len(classes), np.int64)
    for back in (1, 2, 3):
        history[back:] += np.where(place[back:] >= back, classes[:-back], _END_CLASS).astype(np.int64) * CLASSES ** (back - 1)
    return history


def history_counts(blocks: DataFrame) -> DataFrame:
    """How often each class follows each history in training text, in ``_SLICES`` equal parts of all histories."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**4, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                length = _array(batch.column("length"), "<i8", i)
                classes = _array(batch.column("classes"), "u1", i)[_unpacked(batch.column("words"), "<u4", i)]
                trains = np.repeat(~np.array(batch.column("held_out")[i].as_py(), bool), length)
                cells = _histories(classes, length) * CLASSES + classes
                seen += np.bincount(cells[trains], minlength=len(seen))
        if seen.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_SLICES)), pa.array([s.tobytes() for s in np.split(seen, _SLICES)], pa.binary())], ["slice", "counts"]
            )

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**4 // _SLICES, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                total += _array(batch.column("counts"), "<i8", i)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    seen = blocks.select("held_out", "length", "words", "classes").mapInArrow(count, "slice long, counts binary")
    return seen.groupBy("slice").applyInArrow(add, "slice long, counts binary")


def _features(histories: np.ndarray) -> np.ndarray:
    """The hashed features of every history: none, each class, the last two, and pairs that skip a class."""
    a, b, c = (histories // CLASSES**k % CLASSES for k in range(3))
    none = np.zeros_like(a)
    templates = (none, a, b, c, a * CLASSES + b, a * CLASSES + c, b * CLASSES + c)
    return np.stack([(mix((t + (k << 20)).astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64) for k, t in enumerate(templates)], 1)


def _class_logs(weights: np.ndarray, histories: np.ndarray) -> np.ndarray:
    """Natural logarithm of every class's probability after each history."""
    logits = weights[_features(histories)].sum(1)
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def train(counts: DataFrame, steps: int = 8) -> np.ndarray:
    """Feature weights fitted to ``history_counts``; every step sums observed and expected feature counts over all histories.

    Their difference is the gradient of the log-likelihood.
    """
    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(steps):
        shared = counts.sparkSession.sparkContext.broadcast(weights)

        def slopes(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, CLASSES, FEATURES))
            for batch in batches:
                seen = np.stack([_array(batch.column("counts"), "<i8", i) for i in range(len(batch))]).reshape(-1, CLASSES)
                wide = len(seen) // len(batch)
                histories = (batch.column("slice").to_numpy()[:, None] * wide + np.arange(wide)).ravel()
                used = seen.any(1)
                seen, histories = seen[used], histories[used]
                expected = seen.sum(1, keepdims=True) * np.exp(_class_logs(shared.value, histories))
                for feature in _features(histories).T:
                    for label in range(CLASSES):
                        sums[0, label] += np.bincount(feature, seen[:, label], minlength=FEATURES)
                        sums[1, label] += np.bincount(feature, expected[:, label], minlength=FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        total = np.zeros((2, CLASSES, FEATURES))
        for row in counts.mapInArrow(slopes, "sums binary").toLocalIterator():
            total += np.frombuffer(row["sums"]).reshape(total.shape)
        shared.unpersist()
        # A gradient step on the scale of the expected counts. Seven features change together, so a seventh of it never overshoots.
        weights += np.log1p((total[0] - total[1]) / (total[1] + 1)).T / 7
    return weights


class Model(NamedTuple):
    """Class feature weights, and by class and group the tokens and different words of the training text."""

    weights: np.ndarray
    tokens: np.ndarray
    kinds: np.ndarray


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every document's whole text, learned from those not ``held_out``.

    Texts are lower-cased (A-Z) words and one end, which counts as a token. ``base_score`` takes each
    token by its smoothed share of the training text, ``score`` by the model. ``n_known`` tokens occur
    in the training text of ``train_tokens``. A null text is empty, a null ``held_out`` false. Without
    training text all tokens are unknown.
    """
    blocks = saved(encode(documents, held_out), "encoded")
    totals = saved(word_totals(blocks), "word-totals")
    tokens, kinds = cell_sums(totals)
    shares = (tokens + 0.5).reshape(CLASSES, GROUPS)
    shares = (shares / shares.sum(1, keepdims=True)).ravel()
    weights = train(saved(history_counts(blocks).repartition(4), "history-counts"))
    model = documents.sparkSession.sparkContext.broadcast(Model(weights, tokens, kinds))

    def judge(left: pa.Table, right: pa.Table) -> pa.Table:
        weights, tokens, kinds = model.value
        logs = _class_logs(weights, np.arange(CLASSES**3)) / np.log(10)
        right = right.sort_by([("back", "ascending"), ("bucket", "ascending")])
        back = right.column("back").to_numpy()
        counts = np.concatenate([_array(right.column("results"), "<u8", i) for i in np.flatnonzero(back == 0)]).astype(float)
        length, words = _array(left.column("length"), "<i8"), _unpacked(left.column("words"), "<u4")
        keys, kind = _array(left.column("keys"), "<u8"), _array(left.column("classes"), "u1")
        cells = _cells(keys, kind)
        base = np.log10((counts + 0.5) / (tokens.sum() + 0.5 * (kinds.sum() + 1)))
        own = np.log10(shares[cells] * (counts + 0.5) / (tokens + 0.5 * (kinds + 1))[cells])
        likelier = np.full(len(words), MIXTURE[0])
        for b in (1, 2):
            gains = np.concatenate([_unpacked(right.column("results"), "<f2", i) for i in np.flatnonzero(back == b)])
            likelier += MIXTURE[b] * np.exp(gains.astype(float))[_pairs(length, words, keys, cells, b)[1]]
        classes = kind[words]
        first = np.cumsum(length) - length
        each = (counts[words] > 0, base[words], own[words] + np.log10(likelier) + logs[_histories(classes, length), classes])
        known, base_score, full = (np.add.reduceat(e.astype(float), first) for e in each)
        return pa.table(
            {
                "doc_id": left.column("doc_id").combine_chunks().flatten(),
                "held_out": left.column("held_out").combine_chunks().flatten(),
                "n_tokens": length,
                "n_known": known.astype(np.int64),
                "train_tokens": np.full(len(length), int(tokens.sum())),
                "base_score": base_score,
                "score": full,
            }
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    answers = totals.where("block IS NOT NULL").select("block", F.lit(0).cast("long").alias("back"), "bucket", F.col("totals").alias("results"))
    answers = answers.union(pair_gains(blocks, tokens, shares))
    return blocks.select("block", "doc_id", "held_out", "length", "words", "keys", "classes").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        judge, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
