"""Components of chains, stars and random graphs against a plain version."""

from __future__ import annotations

import random

import pytest

from strata.llm.components import connected_components

RNG = random.Random(9)


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(3, 3)],
        [(i, i + 1) for i in range(100)],
        [(7, i) for i in range(60)] + [(1, 2), (2, 1), (2, 2)],
        [(RNG.randrange(300), RNG.randrange(300)) for _ in range(200)],
    ],
)
def test_components(spark, links):
    want = {node: node for link in links for node in link if link[0] != link[1]}
    for a, b in links:
        if a != b:
            low, high = sorted((want[a], want[b]))
            want = {node: low if g == high else g for node, g in want.items()}
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == want and len(rows) == len(want)
