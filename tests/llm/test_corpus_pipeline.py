"""The corpus pipeline over given and odd tables."""

import pytest

import corpus_pipeline
from staryard.llm.corpus import documents, stored


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        counts.append(docs.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_an_empty_table_gives_empty_stages(spark, sf001, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
