"""Mixing keeps targets and limits; packing is gapless, tight, and encodes as the vocabulary's own library does."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from strata.llm import mixing, packing


def test_mix_meets_targets(documents, texts, empty):
    rows = mixing.mix(documents).toPandas()
    assert len(rows) == len(texts) and (rows["taken"] <= 2 * rows["size"]).all()
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.isclose(sources["target"].sum(), 1.5 * sources["size"].sum()) and (sources["target"] <= 2 * sources["size"] + 1e-6).all()
    assert ((sources["taken"] - sources["target"]).abs() <= 0.05 * sources["target"] + 1).all()
    again = mixing.mix(documents.repartition(3)).toPandas()
    assert sorted(zip(rows["doc_id"], rows["taken"])) == sorted(zip(again["doc_id"], again["taken"]))
    assert mixing.mix(empty).count() == 0


def test_packing_round_trip(spark, documents, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    spaced = [(200, "foo\n\n\u3000bar"), (201, "a foo\n\n\xa0bar \n"), (202, "b\n\n\u2003\n \u3000c \u3000"), (203, "\u3000d\n\n e\n\n\x85f")]
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(spaced, "doc_id long, text string"))
    texts = texts + spaced
    rows = packing.pack_documents(documents, f"{folder}/byte_bpe_50k.tiktoken").toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 2048
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 2
    encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows.itertuples()}
    tokens = {(r.doc_id, r.start): r.ids for r in rows.itertuples()}
    for doc_id, text in texts:
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 0], "<u4")
        start = 0
        while start < len(ids):
            length, crc = pieces[doc_id, start]
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
            assert tokens[doc_id, start] == ids[start : start + length].tobytes()
            start += length
    assert packing.pack_documents(empty, f"{folder}/byte_bpe_50k.tiktoken").count() == 0
