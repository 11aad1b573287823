"""Quality rules: drop documents whose statistics lie far outside their language and source.

Each document becomes a vector of transformed counts. For every group (language and source) the
location and scatter of the bulk are estimated by minimum covariance determinant: start from
medians, then repeatedly keep the rows nearest to the current centre and estimate again from
those. Junk cannot drag such an estimate towards itself. Every step is an aggregate over all
documents, so a group's size does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.statistics import text_counts
from strata.llm.tables import saved

#: Least standard deviation of each dimension: smaller spreads, such as no symbols at all, are no evidence.
FLOORS = (0.35, 0.08, 0.07, 0.12, 0.15, 0.12, 0.07)
_D = len(FLOORS)


def _vector() -> Column:
    """Length, word length, and square roots of shares, which evens out their spread."""
    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1))))

    return F.array(
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        share("n_symbols", "n_words"),
        share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"),
        share("n_upper", "word_chars"),
        share("n_stutters", "n_words"),
    )


def _grouped(vectors: DataFrame, min_rows: int) -> DataFrame:
    """Name each row's group: language and source, or the language, or all, whichever first has ``min_rows``."""
    sizes = vectors.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    by_lang = sizes.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("n_lang"))
    sizes = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
    name = (
        F.when(F.col("n") >= min_rows, F.to_json(F.struct("lang", "source")))
        .when(F.col("n_lang") >= min_rows, F.to_json(F.struct("lang")))
        .otherwise("")
    )
    names = sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), name.alias("group"))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return vectors.join(names, same, "left").drop("l", "s", "lang", "source")


def _placed(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of ``x`` from the centre of its group."""

    @F.arrow_udf("double")
    def distance(x: pa.Array, centre: pa.Array, precision: pa.Array) -> pa.Array:
        off = _matrix(x, _D) - _matrix(centre, _D)
        squared = np.einsum("ni,nij,nj->n", off, _matrix(precision, _D * _D).reshape(-1, _D, _D), off)
        return pa.array(np.sqrt(np.maximum(squared, 0)))

    return vectors.join(estimate, "group").select(*vectors.columns, distance("x", "centre", "precision").alias("distance"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _estimates(core: DataFrame, share: float) -> DataFrame:
    """``centre`` and ``precision`` of every group from the sums over its ``core`` rows.

    Keeping only the nearest ``share`` of rows shrinks the scatter; a factor corrects that as for
    normal data.
    """
    draws = np.sort((np.random.default_rng(5).standard_normal((100_000, _D)) ** 2).sum(1))
    spread = _D / draws[: int(share * len(draws))].mean()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of 1, x and x times x of the groups in each batch."""
        for batch in batches:
            names = batch.column("group").dictionary_encode()
            group = names.indices.to_numpy()
            x = _matrix(batch.column("x"), _D)
            x = np.hstack([np.ones((len(x), 1)), x])
            sums = [(x[group == g].T @ x[group == g]).ravel() for g in range(len(names.dictionary))]
            yield pa.RecordBatch.from_arrays([names.dictionary, pa.array(sums, pa.list_(pa.float64()))], ["group", "sums"])

    def estimate(frame: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(frame["sums"].to_numpy()).sum(0).reshape(_D + 1, _D + 1)
        mean = sums[0, 1:] / sums[0, 0]
        scatter = spread * (sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)) + np.diag(np.square(FLOORS))
        return pd.DataFrame({"group": frame["group"][:1], "centre": [mean], "precision": [np.linalg.inv(scatter).ravel()]})

    sums = core.select("group", "x").mapInArrow(add, "group string, sums array<double>")
    return sums.groupBy("group").applyInPandas(estimate, "group string, centre array<double>, precision array<double>")


def robust_distances(vectors: DataFrame, *, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Add ``distance``, each row's robust Mahalanobis distance from its ``group``, to ``vectors``.

    ``share`` of each group's rows, the nearest ones, make its estimate; ``steps`` concentration
    steps refine it.
    """
    median = vectors.groupBy("group").agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(_D))).alias("centre"))
    estimate = saved(median.withColumn("precision", F.lit(np.diag(np.power(FLOORS, -2.0)).ravel())), "estimate")
    for _ in range(steps):
        placed = saved(_placed(vectors.select("group", "x"), estimate), "placed")
        near = saved(placed.groupBy("group").agg(F.percentile_approx("distance", share).alias("limit")), "limits")
        core = placed.join(near, "group").where(F.col("distance") <= F.col("limit"))
        estimate = saved(_estimates(core, share), "estimate")
    return _placed(vectors, estimate)


def judge(documents: DataFrame, *, min_words: int = 50, max_repeat: float = 0.5, max_distance: float = 7.5, min_rows: int = 200) -> DataFrame:
    """Word counts and the verdict ``kept`` for every document.

    ``base_failed`` marks texts of under ``min_words`` words, or with more than ``max_repeat`` of
    their words in repeated three-word phrases. Of the others, those farther than ``max_distance``
    from the bulk of their group go too. A group of under ``min_rows`` documents is judged with its
    language, or with all. A null text has no words and fails; a null language or source is a
    value like any other. Equal rows get equal verdicts.
    """
    counts = saved(text_counts(documents, "doc_id", "lang", "source"), "text-counts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    passed = _grouped(counts.where(~failed).withColumn("x", _vector()), min_rows)
    passed = robust_distances(saved(passed, "vectors"))
    report = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return (
        passed.select(report)
        .unionByName(counts.where(failed).withColumn("distance", F.lit(None).cast("double")).select(report))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def drop_rejected(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` without those that ``judge`` does not keep."""
    rejected = judge(documents, **settings).where("NOT kept").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
