"""Whole-store jobs, link authority and merged shards, on small tables made for the tests."""

import datetime as dt
import random

import pytest

from sievecraft.plans import crawl, split, store_refresh
from sievecraft.sources.tables import ARTICLES

DAY = dt.datetime(2024, 1, 1)


def test_store_is_judged_in_order_of_date(spark):
    long = "palm harvest " * 20
    rows = [
        ("https://a.org/late", "t", long, "old", DAY + dt.timedelta(2), None),
        ("https://b.org/first", "t", long, "old", DAY, None),  # not a listed source, so it blocks no copy
        ("https://a.org/early", "t", long, "old", DAY + dt.timedelta(1), None),
        ("https://a.org/short", "t", "palm", "old", DAY, None),
        ("https://a.org/foreign", "t", "der palm " * 30, "old", DAY, None),
    ]
    found = store_refresh.recurate(
        spark.createDataFrame(rows, ARTICLES), spark.createDataFrame([("Crop", "palm")], "category string, keyword string"),
        spark.createDataFrame([("de", "der", 1)], "lang string, token string, weight int"),
        spark.createDataFrame([("a.org",)], "domain string"),
    ).collect()
    assert {r.url.split("/")[-1]: r.outcome for r in found} == {
        "late": "Duplicate", "first": "Source", "early": "Kept", "short": "Short", "foreign": "Language"}
    assert {r.category for r in found} == {"Crop"}


def test_topics_are_learned_from_wording(spark):
    writes = [("the mill presses fruit", " Mills"), ("a mill boils fruit", "Mills"), ("mill", "Mills"), ("price and market", "Trade"), ("market", None)]
    texts = {"a": "one mill", "b": "the market price", "c": ""}
    found = store_refresh.predict_categories(
        spark.createDataFrame(writes, "content string, category string"), spark.createDataFrame(list(texts.items()), "url string, content string"))
    assert {r.url: r.category for r in found.collect()} == {"a": "Mills", "b": "Trade", "c": "Mills"}


def test_a_second_source_replaces_only_what_it_conflicts_with(spark):
    rng = random.Random(2)
    first = [("ab"[i % 2], f"u{i}", rng.choice(["h1", "h2", "h3", None]), -1) for i in range(12)]
    second = [(rng.choice("ab"), f"u{rng.randrange(16)}", rng.choice(["h1", "h4", "h5", None]), n) for n in range(8)]
    names = "category_key string, url string, hash string, write_seq int"
    want = [r for r in first + second if not any(
        w[3] > r[3] and w[0] == r[0] and (w[1] == r[1] or (w[2] is not None and w[2] == r[2])) for w in second)]
    rows = spark.createDataFrame(second, names)
    once = split.merge_into_shards(spark.createDataFrame(first, names), rows)
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, want))
    assert sorted(map(str, split.merge_into_shards(once, rows).collect())) == sorted(map(str, once.collect()))


def test_hosts_number_their_articles_without_gaps(spark, sf001):
    rows = crawl.crawl_host_budget_job(spark, sf001).toPandas()
    accepted = rows[rows["outcome"] == "Accepted"]
    assert rows.loc[rows["outcome"] != "Accepted", "host_rank"].isna().all() and rows["url"].is_unique
    for _, ranks in accepted.groupby("host")["host_rank"]:
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    ordered = accepted.sort_values(["host", "host_rank"])
    assert (ordered.groupby("host")["depth"].diff().dropna() >= 0).all()


def test_start_urls_share_out_the_whole_crawl(spark, sf001):
    rows = crawl.crawl_seed_yield_job(spark, sf001).toPandas()
    tried = crawl.crawl_from_seeds_job(spark, sf001).toPandas()
    assert rows["n_attempted"].sum() == len(tried) and rows["n_accepted"].sum() == (tried["outcome"] == "Accepted").sum()
    assert set(rows["url"]) == set(tried.loc[tried["depth"] == 0, "url"]) and rows["position"].is_unique
    failed = rows[rows["url"].isin(tried.loc[tried["outcome"] != "Accepted", "url"])]
    assert (failed["n_attempted"] == 1).all() and (failed["n_accepted"] == 0).all()
