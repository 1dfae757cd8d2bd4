import os

from pyspark.sql import functions as F

from burstline.llm.quality import _kth_largest, select_quality_documents


def test_good_documents_stay_and_bad_ones_go(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    learned = read("labels").where("doc_id % 2 = 0")
    found = select_quality_documents(read("documents"), learned).join(read("labels").where("doc_id % 2 = 1"), "doc_id")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(F.avg(F.col("selected").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.97
    assert rates[0] < 0.1


def test_kth_largest_is_exact(spark):
    ranks = [0, 5, 5, 1 << 40, (1 << 62) + 7, (1 << 62) + 9, 77]
    table = spark.createDataFrame([(r,) for r in ranks], "rank long")
    for k in range(1, len(ranks) + 1):
        assert _kth_largest(table, k) == sorted(ranks, reverse=True)[k - 1]


def test_odd_rows(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, None), (2, ""), (3, "good text here"), (3, "good text here"), (4, "bad | bad | bad")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    got = select_quality_documents(documents, labels).collect()
    assert len(got) == 6
    assert [r.selected for r in got if r.doc_id in (1, 2)] == [False, False]
    assert select_quality_documents(documents.where("false"), labels).count() == 0
    assert select_quality_documents(documents, labels.where("false")).count() == 6
