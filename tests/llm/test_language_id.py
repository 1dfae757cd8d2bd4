import os
import random

from pyspark.sql import functions as F

from burstline.llm.language_id import codewords, held_out_predictions, identify_languages, learn_languages


def test_held_out_accuracy(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = held_out_predictions(documents).join(documents.select("doc_id", "lang"), "doc_id")
    held = found.where("held_out and lang is not null")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100
    assert right / total > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_many_languages_and_odd_texts(spark):
    rng = random.Random(8)  # made-up languages: each has its own letters' order
    letters = {f"l{i}": rng.sample("abcdefghijklmnop", 5) for i in range(9)}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(6)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(letters) * 30)]
    odd = [(1000, None, "l1"), (1001, "", None), (1002, "12 34 !", "l2"), (1003, "é", None), (None, "abc", "l1")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(table, learn_languages(table)).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) > 0.95 * len(rows)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred in letters
    assert identify_languages(table, learn_languages(table.where("false"))).where("lang_pred != 'und'").count() == 0
    assert held_out_predictions(table.where("false")).count() == 0
    one = identify_languages(table, learn_languages(table.where("lang = 'l3'"))).where("doc_id = 5").first()
    assert (one.lang_pred, one.score) == ("l3", 1.0)


def test_codewords_lie_apart():
    for count in (2, 3, 4, 9, 40):
        codes = codewords(count)
        distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(distances) >= max(1, codes.shape[1] // 4)
