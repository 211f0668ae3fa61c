"""Taxonomies and allow-lists of any length, against known answers."""

import random
import time

import pytest
from pyspark.sql import functions as F

from sievecraft.functions.keywords import keywords_in
from sievecraft.operators.classify import classify, score_rows
from sievecraft.operators.links import admits, admitted_hosts
from sievecraft.operators.quality import suffix_passes, with_source_gate
from sievecraft.plans import store_jobs
from sievecraft.sources.tables import materialize


@pytest.mark.parametrize("n", [10, 1500, 10_000])
def test_keywords(spark, tmp_out, n):
    # Keyword i is <i>; the even ones belong to "even", the odd ones to "odd".
    taxonomy = spark.range(n).select(F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("category"), F.concat(F.lit("<"), "id", F.lit(">")).alias("keyword"))
    texts = ["<0> <2> <1>", f"<{n - 1}>", "<1> <2>", f"<{n}>", None]
    articles = spark.createDataFrame(list(enumerate(texts)), "url string, content string")
    assert [r.category for r in classify(articles, taxonomy).orderBy("url").collect()] == ["even", "odd", "odd", "Uncategorized", "Uncategorized"]
    scores = {(r.url, r.category_name): r.score for r in score_rows(articles, taxonomy).collect()}
    assert scores["0", "even"] == 2 and scores["0", "odd"] == 1 and len(scores) == 10
    taxonomy.write.parquet(f"{tmp_out}/topic_keywords.parquet")
    articles.write.parquet(f"{tmp_out}/articles.parquet")
    counts = {r.keyword: r.n_articles for r in store_jobs.keyword_hit_counts_job(spark, tmp_out).collect()}
    assert len(counts) == n and counts["<1>"] == 2 and counts["<3>"] == 0


def test_overlapping_keywords_equal_plain_search(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choices("abé ", k=rng.randrange(6))) for _ in range(300)})
    texts = ["".join(rng.choices("abé x", k=rng.randrange(80))) for _ in range(200)] + ["", None]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", keywords_in(F.col("t"), words).alias("k")).collect()
    for r in found:
        text = texts[r.i]
        assert sorted(words[k] for k in r.k) == ([] if text is None else [w for w in words if w in text])


def test_many_keywords_cost_little_more_than_few(spark):
    """Thousands of keywords take less than three times as long as thirty, not a thousand times."""
    texts = spark.range(4000).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.hash("id", i).cast("string")), " ").alias("t"))
    texts = materialize(texts.repartition(4), "texts")

    def seconds(n):
        found = texts.select(F.size(keywords_in(F.col("t"), [f"{i:x}key{i}" for i in range(n)])).alias("n"))
        start = time.perf_counter()
        found.agg(F.sum("n")).collect()
        return time.perf_counter() - start

    seconds(30)
    assert min(seconds(50_000) for _ in range(3)) < 3 * min(seconds(30) for _ in range(3)) + 0.5


@pytest.mark.parametrize("n", [10, 1500, 10_000])
def test_domains(spark, n):
    domains = [f"d{i}.test" for i in range(n)]
    hosts = spark.createDataFrame([(h,) for h in ["d1.test", f"www.d{n - 1}.test", "xd2.test", "other.test", None]], "host string")
    gated = with_source_gate(hosts, spark.createDataFrame([(d,) for d in domains], "domain string"))
    rows = gated.select("host", "source_ok", admits(F.col("host"), domains).alias("a"), suffix_passes(F.col("host"), domains).alias("s")).collect()
    assert {r.host: (r.source_ok, r.a, r.s) for r in rows} == {
        "d1.test": (True, True, True), f"www.d{n - 1}.test": (False, True, True), "xd2.test": (False, True, False),
        "other.test": (False, False, False), None: (False, False, False),
    }


def test_hosts_meet_a_long_allow_list_in_a_join(spark):
    """Two hundred thousand domains, some inside others, against plain search."""
    domains = spark.range(200_000).selectExpr("concat('site', id, '.test') AS domain").union(
        spark.createDataFrame([("a.b",), ("",), (None,), ("a-very-long-name-of-a-host.example",)], "domain string"))
    hosts = ["site7.test", "www.site199999.test:80", "site200000.test", "xsite3.tested", "a.b", "za.bz", "ab", "", "a-very-long-name-of-a-host.examples",
             "a-very-long-name-of-another.example"]
    found = {r.host for r in admitted_hosts(spark.createDataFrame([(h,) for h in hosts], "host string"), domains).collect()}
    assert found == {hosts[i] for i in (0, 1, 3, 4, 5, 8)}
