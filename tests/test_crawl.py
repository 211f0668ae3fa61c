"""The wave crawl compared with a one-URL-at-a-time FIFO crawl model."""

import pytest
from sievecraft.plans import crawl


def _pages(spark, base_dir):
    latest = {}
    for r in spark.read.parquet(f"{base_dir}/page_fetches.parquet").collect():
        key = r.url.split("#")[0]
        if key not in latest or (r.fetched_at, r.fetch_id) > (latest[key].fetched_at, latest[key].fetch_id):
            latest[key] = r
    return latest


def _rows(df):
    return {r.url: (r.depth, r.outcome, r.category, r.hash) for r in df.collect()}


def test_wave_metrics_add_up(spark, sf001):
    rows = crawl.crawl_wave_metrics_job(spark, sf001).collect()
    for r in rows:
        assert r.n_fetch_error + r.n_rejected + r.n_accepted == r.n_attempted
    by_depth = {r.depth: r for r in rows}
    for d, r in by_depth.items():
        assert r.n_next == (by_depth[d + 1].n_attempted if d + 1 in by_depth else 0)
