import os

import corpus_pipeline
from burstline.llm.jobs import stored


def test_stages_keep_columns_and_take_effect(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    docs = stored(spark, folder, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString()
        after.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0.5 * counts[0]
    assert docs.where("text rlike '(?i)token = .[0-9a-f]{40}'").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("size(tokens) > 0").count() == docs.where("text != ''").count()


def test_odd_documents(spark, data_dir):
    # Rows that share an id, or id and text, and clashing column names.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text with more words"), (2, "a b c d e f"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key_a", "'x' as words", "2 as count", "3 as base")
    folder = os.path.join(data_dir, "sf0.01")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.text for r in kept.collect()))) == ["", "None", "a b c d e f", "other text with more words"]
    for stage in (corpus_pipeline.drop_contaminated, corpus_pipeline.redact_secrets):
        assert sorted(stage(spark, docs, folder).collect(), key=str) == sorted(docs.collect(), key=str)
        assert stage(spark, docs.where("false"), folder).count() == 0
    corpus_pipeline.keep_quality(spark, docs, folder).collect()
