"""All stages of the corpus pipeline over a small folder of tables made up for this test."""

import numpy as np

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_stages_keep_one_clean_copy_of_everything(spark, tmp_path):
    near, passage = prose(1, 300), prose(2, 40)
    texts = {i: prose(10 + i, 80) for i in range(10)}
    texts |= {20: near, 21: near + " end", 22: near, 30: passage + " " + prose(3, 20), 40: "", 41: None}
    rows = [(i, t, "en", "web", len(t or ""), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _had_text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 0, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).columns == docs.columns
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept >= set(range(10)) and len(kept & {20, 21, 22}) == 1 and 30 not in kept
