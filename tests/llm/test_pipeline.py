"""The five-stage pipeline on small made-up tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import passage


@pytest.fixture
def tables(spark, odd, scratch):
    def store(docs):
        docs.write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, passage(11, 20)), (2, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return store


def test_odd_rows(spark, odd, tables):
    out = corpus_pipeline.run(spark, tables(odd.withColumn("Training_Shard", F.lit("old")))).collect()
    # One of ids 1 to 3, one of the blank texts; the row without an id holds a benchmark passage.
    assert {r.doc_id for r in out} <= {1, 4, 7, 8, 9} and {1, 7, 9} & {r.doc_id for r in out}
    assert all(0 <= r.training_shard < 16 and r.severity == 1 for r in out)


def test_no_documents(spark, empty, tables):
    out = corpus_pipeline.run(spark, tables(empty))
    assert out.count() == 0 and out.columns == [*empty.columns, "training_shard"]
