"""Fingerprints against a plain version, and their groups against all pairs."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from strata.llm import fingerprints


def plain_fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(signs: dict[int, int], max_bits: int) -> dict[int, int]:
    """The smallest number of everyone's group, from all pairs."""
    group = {i: i for i in signs}
    for a in sorted(signs):
        for b in sorted(signs):
            if a < b and group[a] != group[b] and (signs[a] ^ signs[b]).bit_count() <= max_bits:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_documents_are_grouped(documents, texts, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "_CHUNK", 700)
    rows = fingerprints.near_duplicates(documents, shingle_words=4).collect()
    signs = {i: plain_fingerprint(text, 4) for i, text in texts}
    group = plain_groups(signs, 4)
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows) == sorted((i, f"{signs[i]:016x}", group[i]) for i, _ in texts)
    assert fingerprints.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most_rows", [4096, 60])
def test_crowded_lists_lose_no_pair(spark, monkeypatch, most_rows):
    """Random fingerprints, pairs at every distance up to six, and a dense cloud around one of them."""
    monkeypatch.setattr(fingerprints, "_LIST_ROWS", most_rows)
    rng = random.Random(5)

    def flip(sign: int, n: int) -> int:
        return sign ^ sum(1 << bit for bit in rng.sample(range(64), n))

    signs = [rng.getrandbits(64) for _ in range(300)]
    signs += [flip(sign, i % 7) for i, sign in enumerate(signs[:100])] + [flip(signs[-1], rng.randint(1, 8)) for _ in range(100)]
    signs = dict(enumerate(dict.fromkeys(signs)))
    rows = [(i, sign - (sign >> 63 << 64)) for i, sign in signs.items()]
    links = fingerprints.near_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), max_bits=4).collect()
    group = plain_groups(signs, 4)
    joined = {i: i for i in signs}
    for a, b in links:
        low, high = sorted((joined[a], joined[b]))
        joined = {i: low if g == high else g for i, g in joined.items()}
    assert joined == group
