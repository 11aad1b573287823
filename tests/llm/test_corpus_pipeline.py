"""The whole pipeline on a small table with odd rows and clashing extra columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_originals_and_pack_them(spark, documents, tmp_path):
    extra = documents.withColumn("text_sha256", documents["size"]).withColumn("node", documents["n_chars"])
    extra.write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen, texts = spark.read.parquet(str(tmp_path / "documents.parquet")), {}, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == extra.columns
        rows = docs.select("doc_id", "text").collect()
        seen[name], texts[name] = [r["doc_id"] for r in rows], [r["text"].lower() for r in rows]
    # Too short or empty texts go first; then one of each text stays, and one of each group of near copies.
    assert not {90, 91, 92, 93} & set(seen["quality rules"]) and set(range(60)) <= set(seen["quality rules"])
    assert sorted(texts["exact dedup"]) == sorted(set(texts["quality rules"])) != sorted(texts["quality rules"])
    assert set(range(61, 80, 2)) <= set(seen["exact dedup"]) and not set(range(61, 80, 2)) & set(seen["near dedup"])
    assert set(range(20, 60)) <= set(seen["near dedup"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["sequence_id", "offset"])
    assert set(packed["doc_id"]) <= set(seen["near dedup"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 2048
    assert (packed["ids"].map(len) == 4 * packed["length"]).all()


def test_empty_table(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
