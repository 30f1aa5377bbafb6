"""The stages of the pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tiny_dir))
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    batches = corpus_pipeline.pack(spark, docs, tiny_dir)
    assert batches.select("doc_id").distinct().count() == sizes[-1]
