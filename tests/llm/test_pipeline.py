"""The corpus pipeline over a small table with odd rows."""

import random

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, odd_documents, tmp_path):
    random.seed(2)
    syllables = [a + b for a in "bdfgklmnprstv" for b in ("a", "e", "in", "or", "u")]
    prose = " ".join("".join(random.choices(syllables, k=random.choice([1, 2, 2, 3]))) for _ in range(200))
    more = spark.createDataFrame([(20, prose, "a", 1, True), (21, prose, None, 2, False), (22, prose + " bob@site.example.org", "b", 3, True)],
                                 odd_documents.schema)
    odd_documents.union(more).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(20, 1, 0), (4, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == {20}
