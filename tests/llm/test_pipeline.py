"""The corpus pipeline stage by stage."""

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*columns, "shard"] and mixed.count() > 0


def test_benchmark_passages_are_cut_out_of_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage), (2, "of the")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    own = "the rest of the text stays as it was written and is longer than the passage"
    rows = [(1, f"{own} {passage}. {own}"), (2, f"{passage} only"), (3, own), (4, "Of the"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"{own} . {own}", 3: own, 5: None}


def test_an_empty_corpus_passes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
