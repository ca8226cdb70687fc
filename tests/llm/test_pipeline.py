"""The whole pipeline on a small table with planted copies and junk."""

from __future__ import annotations

from texts import ODD, prose, table

import corpus_pipeline


def test_stages_pass_documents_on(spark, scratch):
    clean = [prose(k, 150) for k in range(60)]
    texts = clean + clean[:5] + [clean[7].replace("a", "a", 1) + " more words"] + ["junk " * 200] + ODD
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == corpus_pipeline.COLUMNS
        assert set(range(1, 61)) <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert not {61, 62, 63, 64, 65, 67} & {r.doc_id for r in docs.select("doc_id").collect()}
    assert corpus_pipeline.run(spark, scratch).count() > 60
