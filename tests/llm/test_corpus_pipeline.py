import os

from pyspark.sql import functions as F

import corpus_pipeline
from basketcast.llm import common


def test_stages_keep_clean_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, kept, small)
        assert now.columns == docs.columns and 0 < now.count() <= kept.count(), name
        kept = now
    packed = corpus_pipeline.run(spark, small)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in kept.collect()}


def test_rejected_ids_go_and_rows_without_id_stay(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", 2), (2, "b", 2), (2, "b", 2), (None, "c", 1)], "doc_id long, text string, id int")
    rejected = spark.createDataFrame([(2,), (2,), (None,), (9,)], "id long")
    for limit in (common.REJECTED_ROWS, 1):
        monkeypatch.setattr(common, "REJECTED_ROWS", limit)
        left = common.without_ids(docs, "doc_id", rejected)
        assert left.columns == docs.columns
        assert sorted(r["text"] for r in left.collect()) == ["a", "c"]


def test_the_learned_languages_decide(spark):
    """Made-up texts: labelled English, then unlabelled English, Chinese, noise and text without a letter."""
    words = "the river runs past an old stone house and the garden in the north".split()
    english = [(i, " ".join(words[i % 7:] + words[:i % 9]), "en") for i in range(60)]
    others = [(100, "the old house in the garden", None), (101, "\u6cb3\u6d41\u7ecf\u8fc7\u8001\u77f3\u5c4b", None),
              (102, "\u00fe\u0153\u01a3\u0292\u00f0\u0142", None), (103, "12 ?!", None), (104, None, None)]
    docs = spark.createDataFrame(english + others, "doc_id long, text string, lang string")
    kept = lambda d: {r["doc_id"] for r in corpus_pipeline.known_language(spark, d, "").collect()}
    assert kept(docs) == {*range(60), 100}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(60), 100, 101, 102}
