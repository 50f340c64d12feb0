"""The corpus pipeline, and all operators on tables without rows."""

import corpus_pipeline
from rows import documents, odd_texts, prose


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    item = prose(50, 40)
    # the address is made up for the test
    marked = [f"{prose(51, 60)} {item} {prose(52, 60)}", f"{prose(53, 60)} write to x.y@mail.example.org {prose(54, 60)}"]
    clean = [prose(60 + i, 80) for i in range(12)]
    texts = [*odd_texts(), *marked, *clean]
    docs = documents(spark, texts, lang=["xx"] * len(texts), source=["a", "b", None])
    docs = docs.unionByName(docs.where("doc_id = 20"))  # a repeated row
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    stage = {name: run(spark, docs, scratch_dir) for name, run in corpus_pipeline.STAGES}
    for name, out in stage.items():
        assert out.columns == docs.columns, name
    ids = {name: sorted(r.doc_id for r in out.select("doc_id").collect()) for name, out in stage.items()}
    every = sorted([*range(len(texts)), 20])
    assert ids["language"] == [i for i in every if i > 2]
    assert ids["near duplicates"] == [i for i in every if i not in (1, 2, 4, 7, 8, 15)]
    assert ids["benchmarks"] == [i for i in every if i != 16]
    assert ids["personal data"] == every
    assert "[EMAIL]" in stage["personal data"].where("doc_id = 17").first().text

    out = corpus_pipeline.run(spark, scratch_dir).collect()
    assert 0 < len(out) and {r.doc_id for r in out} <= set(every) - {0, 1, 2, 4, 7, 8, 15, 16}
    assert all(1 <= r.copies <= 3 for r in out)


def test_documents_without_any_label_stay(spark, scratch_dir):
    docs = documents(spark, [prose(1, 30), None, "", "12 — 3", "漢字", "é"])
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (4, None), (5, None)]


def test_documents_in_unknown_scripts_are_dropped(spark, scratch_dir):
    texts = ["the cat sat on the mat", "die katze sitzt auf der matte", "საქართველო ქვეყანაა", "我们今天去公园散步", "我们今天去公园散步", "ქართული ენა", "the dog", "😀 the cat 😀"]
    language = dict(corpus_pipeline.STAGES)["language"]
    kept = language(spark, documents(spark, texts, lang=["en", "de", *[None] * 6]), scratch_dir)
    assert {r.doc_id: r.lang for r in kept.collect()} == {0: "en", 1: "de", 6: "en", 7: "en"}
    kept = language(spark, documents(spark, texts, lang=["en", "de", "ka", "zh", *[None] * 4]), scratch_dir)
    assert {r.doc_id: r.lang for r in kept.collect()} == {0: "en", 1: "de", 2: "ka", 3: "zh", 4: "zh", 5: "ka", 6: "en", 7: "en"}


def test_pipeline_of_no_documents(spark, scratch_dir):
    documents(spark, ["x"]).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
