"""Plan shape: filters reach the scan, HTML leaves the plan before any shuffle, no
row-at-a-time Python, no cartesian products."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from sievecraft.config import CurationConfig
from sievecraft.plans import crawl, curate, page_jobs
from sievecraft.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_html_pass_plan(spark, sf001):
    inputs = curate.load_inputs(spark, sf001)
    plan = _plan(curate.analysed_pages(inputs.fetches, inputs.taxonomy, inputs.profile))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan
    # The shuffle that collapses repeats carries derived columns, not the raw body: the only
    # exchange reading html is the one that spreads a single-split scan over the cores.
    lines = plan.splitlines()
    dedupe = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(fetch_id" in ln and "ENSURE_REQUIREMENTS" in ln]
    assert dedupe
    python_at = min(i for i, ln in enumerate(lines) if "ArrowEvalPython" in ln)
    assert all(i < python_at for i in dedupe)


def test_curation_plan(spark, sf001):
    plan = _plan(curate.curated_outcomes(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "html" not in plan


def test_filters_pushed_to_scan(spark, sf001):
    plan = _plan(page_jobs.source_gate_job(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scan and "PushedFilters: [" in scan[0] and "status" in scan[0]
    assert re.search(r"ReadSchema: struct<fetch_id:bigint,url:string,status:int,fetch_error:string>", scan[0])


def test_crawl_waves_do_not_move_the_page_table(spark, sf001):
    inputs = crawl.crawl_inputs(spark, sf001)
    pages = crawl.build_page_table(inputs, CurationConfig())
    wave = read_table(spark, sf001, "pending_urls")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        verdicts = crawl.gate_wave(wave, pages, inputs.domains, read_table(spark, sf001, "articles"), CurationConfig())
        facts = _plan(verdicts)
        text = _plan(wave.withColumn("fetch_key", F.col("url")).join(pages.select("fetch_key", "content"), "fetch_key"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for plan in (facts, text):
        scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "crawl_pages" in ln]
        assert scans and all("Bucketed: true" in ln for ln in scans)
        # The wave is dealt to fit the buckets; nothing else is exchanged by the key.  The gate reads the wave twice.
        joins = plan.count("SortMergeJoin [fetch_key")
        assert joins and plan.count("Exchange hashpartitioning(fetch_key") == joins


def test_language_and_category_share_a_python_worker(spark, sf001):
    inputs = crawl.crawl_inputs(spark, sf001)
    plan = _plan(crawl.page_table(inputs.fetches, inputs.taxonomy, inputs.profile, ["example"]))
    # One worker decodes; one reads the normalised text.
    assert plan.count("ArrowEvalPython") == 2


def test_page_workers_get_few_pages_at_a_time(spark, sf001, monkeypatch):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    text = F.concat(F.repeat(F.lit("x"), 10_000), F.col("id").cast("string"))  # 20 MB in all
    table = spark.range(0, 2000, 1, 1).select(F.col("id").alias("fetch_key"), batch_bytes(text).alias("size"))
    monkeypatch.setattr(crawl, "page_table", lambda *_: table)
    pages = crawl.build_page_table(crawl.crawl_inputs(spark, sf001), CurationConfig())
    assert pages.count() == 2000 and pages.agg(F.max("size")).first()[0] < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limit
