"""Mixing sources to target weights by balanced sampling.

Every source gets a share of the words to train on. A source's documents are taken a whole number
of times each, and some once more. Which ones is decided by the cube method: all start with the
same fractional inclusion, which then moves in directions that keep both the number of documents
and their words in balance, until all but two of a group are in or out. What is left of the groups
is pooled and moved again. The last two of a source are rounded, and single documents make up the
difference.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.words import WORD_PATTERN

_FAN_IN = 5_000
_FRACTIONAL = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source with ``source_size`` and ``target``, from rows of ``source`` and ``size``.

    Sources in code point order (null last) weigh ``weights``, repeating. Together they get
    ``share`` of all words, none over ``most`` times its own; what a source cannot take is shared
    by weight among the others. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[(rank % len(weights)).cast("int")])
    # Sources fill up in the order of room per weight. If those before one are full and the others open, a weight of 1
    # gets that row's level. Too few or too many full sources both give a lower level than the right ones.
    room = most * F.col("source_size")
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(everywhere)
    return totals.withColumn("level", left / open_weight).select("source", "source_size", F.least(room, level * F.col("weight")).alias("target"))


def _move(inclusion: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: change fractional inclusions, three at a time, along the null space of both totals.

    Ends with at most two fractions. The sum of inclusions and the sum of included words stay.
    """
    result = inclusion.astype(float)
    draws = iter(rng.random(2 * len(result) + 2))
    held: list[int] = []
    for unit in range(len(result)):
        if not _FRACTIONAL < result[unit] < 1 - _FRACTIONAL:
            continue
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        u, v, w = float(size[c] - size[b]), float(size[a] - size[c]), float(size[b] - size[a])
        if u == v == w == 0:
            u, v = 1.0, -1.0
        up = down = np.inf
        for k, d in ((a, u), (b, v), (c, w)):
            if d:
                rise, fall = (1 - result[k]) / abs(d), result[k] / abs(d)
                up, down = min(up, rise if d > 0 else fall), min(down, fall if d > 0 else rise)
        step = up if next(draws) * (up + down) < down else -down
        for k, d in ((a, u), (b, v), (c, w)):
            result[k] += step * d
        held = [k for k in held if _FRACTIONAL < result[k] < 1 - _FRACTIONAL]
    return result


def _fly(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["draw", "doc_id", "size"]).reset_index(drop=True)
    seed = int(frame["draw"].iloc[0]) & 0x7FFFFFFF
    frame["inclusion"] = _move(frame["inclusion"].to_numpy(), frame["size"].to_numpy(), np.random.default_rng(seed))
    return frame


def _settle(frame: pd.DataFrame) -> pd.DataFrame:
    """Landing phase: put the last fractions in or out, then swap single rows while that brings the words nearer."""
    size = frame["size"].to_numpy(float)
    wanted = (size * frame["inclusion"].to_numpy()).sum()
    frame = _fly(frame)
    size, chosen = frame["size"].to_numpy(float), frame["inclusion"].round().to_numpy()
    missing = wanted - (size * chosen).sum()
    while len(size):
        after = np.abs(missing - np.where(chosen > 0, -size, size))
        best = after.argmin()
        if after[best] >= abs(missing):
            break
        missing += size[best] if chosen[best] else -size[best]
        chosen[best] = 1 - chosen[best]
    frame["inclusion"] = chosen
    return frame


def balanced_sample(rows: DataFrame, group: str, *, group_rows: int = 10_000) -> DataFrame:
    """Turn every row's fractional ``inclusion`` into 0 or 1, balancing rows and ``size`` within each ``group``.

    Rows need ``doc_id``, ``size``, ``inclusion`` and ``draw``, a hash that orders them. No task
    gets more than about ``group_rows`` rows, however large a group is.
    """
    fractional = (F.col("inclusion") > _FRACTIONAL) & (F.col("inclusion") < 1 - _FRACTIONAL)
    parts = saved(rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("parts")), "parts")
    rows = rows.join(parts, rows[group].eqNullSafe(parts[group])).drop(parts[group])
    most = rows.agg(F.max("parts")).first()[0] or 1
    rows = rows.withColumn("part", F.pmod("draw", "parts"))
    done = []
    while most > 1:
        rows = saved(rows.groupBy(group, "part").applyInPandas(_fly, rows.schema), "flight")
        done.append(rows.where(~fractional))
        rows = rows.where(fractional).withColumn("part", F.floor(F.col("part") / _FAN_IN))
        most = -(-most // _FAN_IN)
    landed = rows.groupBy(group).applyInPandas(_settle, rows.schema)
    for part in done:
        landed = landed.unionByName(part)
    return landed.drop("part", "parts")


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(documents: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words each document gives to the mix: ``taken``, its ``size`` times its number of copies.

    ``target`` is the words wanted of its source (see ``source_targets``). A document is taken up to
    ``most`` times. A null text has no words and gives none. Null sources form one source. The draw
    depends on ``doc_id`` and size alone, so reruns agree; repeated rows are drawn one by one.
    """
    sizes = saved(documents.select("doc_id", "source", _word_count("text").alias("size")), "sizes")
    # Read back from a table of one row per source, the targets reach the documents without shuffling those.
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        rows.withColumn("times", F.floor(copies + _FRACTIONAL))
        .withColumn("inclusion", F.greatest(copies - F.col("times"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64("doc_id", "size"))
    )
    taken = (F.col("size") * (F.col("times") + F.round("inclusion"))).cast("long")
    return balanced_sample(rows, "source").select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` with every row as many times as ``mix`` takes it; rows of equal id and size share their copies evenly."""
    size = _word_count("text")
    times = F.round(F.sum(F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0)) / F.count(F.lit(1))).cast("int")
    taken = mix(documents, **settings).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(times.alias("_times"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size"))
    rows = documents.withColumn("_words", size).join(taken.where("_times > 0"), same)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(documents.columns)
