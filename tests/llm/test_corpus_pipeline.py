"""Stages of the corpus preparation on made-up rows."""

import random

import corpus_pipeline


def test_distinct_documents_keep_rows_without_or_with_repeated_ids(spark):
    texts = ["gravel moves in spring floods along the river", "a baker sells bread before the sun is up",
             "old maps show roads that nobody walks today", "the choir sings twice a year in the town hall"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (3, texts[2]), (None, texts[3])]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, (0, 0, 3, 5), strict=True))


def test_stages_keep_rows_and_columns_whose_names_clash(spark, scratch_dir):
    """Made-up documents and labels; shouted texts are poor, "grobnik" is an insult."""
    random.seed(3)
    words = "river stone walk green morning paper you house".split()
    rows, marks = [], []
    for i in range(500):
        good, toxic, text = i % 3 > 0, i % 4 == 0, [random.choice(words) for _ in range(40)]
        if toxic:
            text[5:5] = ["you", "grobnik"]
        rows.append((i, " ".join(text) if good else "!! ".join(text).upper(), "ab"[i % 2], 0.5, 7, "x", i))
        marks.append((i, int(good), int(toxic)))
    item = "The quick analysis of seven distant rivers shows that gravel moves mostly in spring floods."
    rows += [(900, "walk " + item, "a", 0.5, 7, "x", 1), (901, rows[1][1], "a", 0.5, 7, "x", 1), (None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality_score double, toxicity int, row_key string, _row long")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = {r[0] for r in stages["quality"](spark, docs, scratch_dir).collect()}
    assert sum((i in good) == (i % 3 > 0) for i in range(500)) > 480
    harmless = {r[0] for r in stages["toxicity"](spark, docs, scratch_dir).collect()}
    assert sum((i in harmless) == (i % 4 > 0) for i in range(500)) > 480
    for name, gone in (("near-duplicates", {901}), ("decontamination", {900})):
        kept = stages[name](spark, docs, scratch_dir)
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] not in gone}
    assert stages["mixing"](spark, docs, scratch_dir).count() == len(rows)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    mix = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in mix.collect()} <= good & harmless and mix.count() > 200
    assert all(stage(spark, docs.limit(0), scratch_dir).count() == 0 for stage in stages.values())
