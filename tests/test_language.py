"""Profile language detection and the learned identifier."""

from pyspark.sql import functions as F

from sievecraft.operators.language import detect_language
from sievecraft.operators.learned_language import fit, predict
from sievecraft.plans import page_jobs


def test_profile_ties_and_zero_scores(spark):
    prof = spark.createDataFrame([("en", "the", 1), ("fr", "le", 1), ("de", "der", 2)], "lang string, token string, weight long")
    docs = spark.createDataFrame([(1, "the le"), (2, "nothing here"), (3, "der the the"), (4, "the. le.")], "doc_id long, content string")
    got = {r.doc_id: r.lang for r in detect_language(docs, prof).collect()}
    assert got == {1: "fr", 2: None, 3: "en", 4: None}


def test_many_languages_with_long_word_lists(spark):
    rows = [(f"l{i:03d}", f"w{i}x{j}", 1 + j % 3) for i in range(300) for j in range(100)] + [("zz", "minus", -5), (None, "w1x1", 9), ("aa", None, 9), ("aa", "", 9)]
    prof = spark.createDataFrame(rows, "lang string, token string, weight long")
    texts = ["w7x0 w8x2", "w7x0 w8x0", "minus", "", None, "  w299x5 ", "minus w1x1 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, content string")
    got = {r.doc_id: r.lang for r in detect_language(docs, prof).collect()}
    assert got == {0: "l008", 1: "l008", 2: None, 3: None, 4: None, 5: "l299", 6: "l001"}


def test_learned_detector_cross_validated(spark, sf001):
    rows = page_jobs.declared_language_rows(spark, sf001).cache()
    labelled = rows.where(F.col("label").isNotNull())
    hits = total = 0
    for fold in range(5):
        train = labelled.where(F.col("fetch_id") % 5 != fold)
        test = labelled.where((F.col("fetch_id") % 5 == fold) & (F.length("content") >= 100))
        pred = predict(fit(train), test).collect()
        hits += sum(1 for r in pred if r.lang == r.label)
        total += len(pred)
    assert total > 0 and hits / total >= 0.9, (hits, total)
