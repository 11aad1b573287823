"""Quality classifier: gradient-boosted trees on histograms of document statistics.

Documents are reduced to their length and ratios of counts (``RATIOS``). Trees are grown on a bounded sample of
labelled rows from per-bin gradient sums, then stored as flat arrays: node ``i`` of a tree has its
children at ``2i + 1`` and ``2i + 2``, so a whole batch walks all trees with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.statistics import text_counts
from strata.llm.tables import bounded_sample

RATIOS = (
    ("word_chars", "n_words"), ("n_words", "n_lines"), ("n_symbols", "n_words"), ("n_upper", "word_chars"),
    ("n_digits", "word_chars"), ("n_marks", "n_words"), ("n_distinct_words", "n_words"), ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"),
)


class Trees(NamedTuple):
    """A fitted model: one row per tree, one column per node; leaves are the last level."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def document_features(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and one array column ``features`` for every document; an empty or null text has zero counts."""
    ratios = (F.col(part) / F.greatest(F.col(whole), F.lit(1)) for part, whole in RATIOS)
    return text_counts(documents, *keep).select(*keep, F.array(F.log1p("n_words"), *ratios).alias("features"))


def _grow(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, edges: np.ndarray, depth: int, leaf_rows: float):
    """One tree on binned features; ``slope`` and ``bend`` are the loss's first and second derivatives."""
    n_features, n_bins = edges.shape[0], edges.shape[1] + 1
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(bins), np.int64)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        at = (((node - first) * n_features)[:, None] + np.arange(n_features)) * n_bins + bins
        shape = (width, n_features, n_bins)
        g, h = (
            np.bincount(at.ravel(), np.repeat(w, n_features), minlength=width * n_features * n_bins).reshape(shape).cumsum(2)
            for w in (slope, bend)
        )
        all_g, all_h = g[:, :, -1:], h[:, :, -1:]
        gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
        gain[(h < leaf_rows) | (all_h - h < leaf_rows)] = 0
        best = gain[:, :, :-1].reshape(width, -1).argmax(1)
        f, b = best // (n_bins - 1), best % (n_bins - 1)
        split = gain[np.arange(width), f, b] > 1e-6
        feature[first : first + width] = f
        threshold[first : first + width] = np.where(split, edges[f, b], np.inf)
        cut = np.where(split, b, n_bins)
        local = node - first
        node = 2 * node + 1 + (bins[np.arange(len(bins)), f[local]] > cut[local])
    leaves = node - inner
    g, h = (np.bincount(leaves, w, minlength=inner + 1) for w in (slope, bend))
    return feature, threshold, -g / (h + 1), leaves


def fit(
    labelled: DataFrame, key: str, label: str, *, max_rows: int = 40_000, trees: int = 60, depth: int = 4, rate: float = 0.2, n_bins: int = 64
) -> Trees:
    """Fit trees that tell label 1 from 0, on about ``max_rows`` rows picked by a hash of ``key``.

    Rows without a label are left out. With no labelled row the model scores 0.5 everywhere; with
    one class only, the share of that class.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    rows = bounded_sample(labelled, F.col(key), max_rows).select(key, "features", F.col(label).cast("double").alias("y")).toPandas()
    rows = rows.sort_values(key, kind="stable")
    y = rows["y"].to_numpy(float)
    prior = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(prior, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
    x = np.stack(rows["features"].to_numpy())
    edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
    grown, margin = [], np.full(len(y), prior)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        feature, threshold, leaf, leaves = _grow(bins, p - y, p * (1 - p), edges, depth, 2.0)
        grown.append((feature, threshold, rate * leaf))
        margin += rate * leaf[leaves]
    return Trees(prior, *(np.stack(part) for part in zip(*grown, strict=True)))


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for every row of ``x``."""
    margin = np.full(len(x), model.prior)
    if len(model.feature):
        tree = np.arange(len(model.feature))
        rows, node = np.arange(len(x))[:, None], np.zeros((len(x), len(tree)), np.int64)
        for _ in range(int(np.log2(model.leaf.shape[1]))):
            node = 2 * node + 1 + (x[rows, model.feature[tree, node]] > model.threshold[tree, node])
        margin += model.leaf[tree, node - model.feature.shape[1]].sum(1)
    return 1 / (1 + np.exp(-margin))


def score(features: DataFrame, model: Trees, *keep: str) -> DataFrame:
    """``keep`` and the probability ``score`` of every row of ``features``."""
    features = features.select(*keep, "features")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(RATIOS) + 1)
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(predict(model, x))], [*keep, "score"])

    return features.mapInArrow(walk, features.select(*keep, F.lit(0.0).alias("score")).schema)
