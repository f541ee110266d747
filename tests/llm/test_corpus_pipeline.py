"""The whole pipeline over a small folder of made-up documents."""

import corpus_pipeline


def test_run_packs_what_the_stages_keep(spark, scratch):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(200))
    item = "the benchmark asks which of these twelve answers would surprise a careful reader most"
    rows = [(1, text(1)), (2, text(1)), (3, text(3) + " " + item), (4, "short"), (5, text(5) + ' token = "ab12cd34ef"'), (None, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 5}
    masked = corpus_pipeline.secret_scans(spark, docs, scratch)
    assert masked.columns == docs.columns and masked.where("text like '%[SECRET]%'").count() == 1
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0
