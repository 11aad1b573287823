"""Deduplication against plain Python versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from strata.llm import exact_dedup, near_dedup, passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies(documents, texts, empty):
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts:
        groups.setdefault(text.translate(LOWER), []).append(doc_id)
    want = Counter((i, max(groups[t.translate(LOWER)]), len(groups[t.translate(LOWER)])) for i, t in texts)
    rows = exact_dedup.copies(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.copies(empty).count() == 0


def near_groups(texts):
    """The shingle sets of ``texts`` and the smallest id of each one's group, from all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = text.translate(LOWER).split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_copies(documents, texts, empty):
    sets, group = near_groups(texts)
    rows = near_dedup.near_duplicates(documents, shingle_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(rows) == len(texts)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_copies_that_share_a_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_PART_ROWS", 40)
    rng = random.Random(8)
    template = " ".join(f"t{i}" for i in range(120))
    own = [[f"w{rng.randrange(10**9)}" for _ in range(26)] for _ in range(400)]
    for i in range(60):
        own[i + 300][:13] = own[i][:13]
    texts = [(i, f"{template} {' '.join(words)}") for i, words in enumerate(own)]
    _, group = near_groups(texts)
    assert len(set(group.values())) == 340
    rows = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), shingle_words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_repeated_passages(documents, texts, empty):
    size, first = 50, {}
    split = [(i, t.split()) for i, t in texts]
    for doc_id, words in split:
        for p in range(len(words) - size + 1):
            key = tuple(words[p : p + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, words in split:
        gone = {q for p in range(len(words) - size + 1) if first[tuple(words[p : p + size])] < doc_id for q in range(p, p + size)}
        kept = " ".join(w for q, w in enumerate(words) if q not in gone)
        want[doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    rows = passages.repeated_passages(documents).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows) == want
    assert passages.repeated_passages(empty).count() == 0
