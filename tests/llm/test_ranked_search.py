"""Ranked search against scores counted one document and term at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from strata.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranking(texts, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in texts if terms(text)]
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1))) for t, n in holding.items()}
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * len(counts) // n_terms
            score = sum(weight.get(t, 0) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms(text))
            scored += [(-score, doc_id)] * (score > 0)
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_ranking(spark, documents, texts, empty, monkeypatch):
    monkeypatch.setattr(ranked_search, "_TILE_DOCUMENTS", 16)
    monkeypatch.setattr(ranked_search, "_TILE_QUERIES", 3)
    rng = random.Random(2)
    words = [word for _, text in texts[:60] for word in text.split(" ")]
    items = [(i, " ".join(rng.choices(words, k=20)) + "!") for i in range(8)]
    items += [(8, None), (9, ""), (10, "--"), (11, "nowhere"), (12, "ONE one, Øl"), (13, f"{words[0]} " * 5000), (14, "x" * 300_000)]
    table = spark.createDataFrame([(*item, "clashes") for item in [*items, items[0]]], "item_id long, text string, doc_id string")
    # Words too heavy for one exact product, and more words than one tile takes.
    monkeypatch.setattr(ranked_search, "_EXACT", 20_000 * 10**6)
    monkeypatch.setattr(ranked_search, "_TILE_WORDS", 7)
    rows = ranked_search.best_documents(documents, table, k=4).collect()
    assert sorted(tuple(r) for r in rows) == plain_ranking(texts, items, 4)
    assert ranked_search.best_documents(empty, table).count() == 0
    assert ranked_search.best_documents(documents, table.limit(0)).count() == 0


def test_equal_scores_rank_by_id(spark, monkeypatch):
    """Many copies of one text spread over partitions and passes."""
    monkeypatch.setattr(ranked_search, "_PASS_BYTES", 8)
    monkeypatch.setattr(ranked_search, "_TILE_DOCUMENTS", 8)
    texts = [(i, "red Ähre 7") for i in range(100)] + [(i, "blue") for i in range(100, 300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    items = [(1, "ähre"), (2, "Ähre red"), (3, "BLUE")]
    rows = ranked_search.best_documents(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in rows) == plain_ranking(texts, items, 10)
