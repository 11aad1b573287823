"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For every ``node`` of the links (``a``, ``b``) the smallest node that it reaches, as ``component``.

    In each round every node joins the neighbour that comes first in a random order, if that one comes before
    itself, and then moves on to the node that one has joined. Nodes that have met become one, and of the links only those between
    different ones remain, so that links and nodes shrink by a share in every round.
    """
    order = F.struct(F.xxhash64("b"), "b").alias("order")
    joined: list[DataFrame] = []
    links = saved(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.select("a", order).groupBy("a").agg(F.min("order").alias("order"))
        own = F.struct(F.xxhash64("a"), F.col("a").alias("b"))
        to = saved(first.select(F.col("a").alias("node"), F.least("order", own)["b"].alias("to")), "joined")
        further = to.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = saved(to.join(further, "to").select("node", F.col("end").alias("to")), "joined")
        joined.append(ends)
        for end in ("a", "b"):
            links = links.join(ends.select(F.col("node").alias(end), "to"), end).drop(end).withColumnRenamed("to", end)
        links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = joined.pop()
    while joined:
        names = last.select(F.col("node").alias("to"), F.col("to").alias("end"))
        last = joined.pop().join(names, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    last = saved(last, "joined")
    return saved(last.join(last.groupBy("to").agg(F.min("node").alias("component")), "to").select("node", "component"), "components")


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of rows ``a`` with those of rows ``b``, in place. ``group`` names each row's group by a row's number."""
    while True:
        one, two = group[a], group[b]
        apart = one != two
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        # Every group joins one of a smaller number, so that the steps below cannot run in circles.
        to = np.arange(len(group))
        to[np.maximum(one, two)[apart]] = np.minimum(one, two)[apart]
        while (to[to] != to).any():
            to = to[to]
        group[:] = to[group]


def least_of_group(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every row the smallest of its group's ``values``."""
    least = values.copy()
    np.minimum.at(least, group, values)
    return least[group]
