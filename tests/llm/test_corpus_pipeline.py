"""The corpus pipeline over the smallest tables: what each stage decides shows in the result."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_one_copy_and_no_leaks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]]
    mix = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"]: r for r in mix.collect()}
    assert len(kept) == mix.count() > len(before) / 5 and set(kept) <= set(before)
    assert mix.where(F.col("copies") < 1).isEmpty()
    texts = Counter(before[i]["text"] for i in kept if before[i]["text"])
    assert max(texts.values()) == 1
    assert not any(item in text for text in texts for item in items)
    for i, row in kept.items():
        assert (row["lang"], row["source"]) == (before[i]["lang"], before[i]["source"])
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert any(row["text"] != before[i]["text"] for i, row in kept.items())
