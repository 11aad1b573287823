"""Small document tables built by the tests, with the odd rows every operation must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: originals, exact and near copies, shared passages, nulls, empties, one long text, a repeated row."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.randint(60, 200)))
        rows.append([i, text, "en" if i % 3 else "fr", f"src{i % 4}"])
    passage = " ".join(rng.choices(words, k=55))
    for i in range(60, 80):
        base = rows[i - 60][1].split(" ")
        base[len(base) // 2] = "changed"
        rows.append([i, " ".join(base) if i % 2 else rows[i - 60][1].upper(), "en", "src0"])
    for i in range(80, 90):
        rows.append([i, f"{' '.join(rng.choices(words, k=30))}\n{passage}\t{' '.join(rng.choices(words, k=20))}", "fr", None])
    rows += [[90, None, None, None], [91, "", "en", "src1"], [92, " \n\t ", "en", "src1"], [93, "one", "en", "src2"]]
    rows += [[94, " ".join(rng.choices(words, k=9000)), "en", "src3"], [95, "x" * 300_000, "en", "src3"], rows[5]]
    return spark.createDataFrame([(*row, 7, "clashes") for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def texts(documents):
    return [(row["doc_id"], row["text"] or "") for row in documents.collect()]


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)
