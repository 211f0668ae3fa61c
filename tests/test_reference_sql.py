"""Each job equals its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from sievecraft.plans import frontier_jobs as FJ
from sievecraft.plans import page_jobs as PJ
from sievecraft.plans import store_jobs as SJ
from sievecraft.plans import text_jobs as TJ

CASES = {
    "dedupe_fetch_log": (PJ.dedupe_fetch_log_job, PJ.ONE_ROW_PER_FETCH_SQL),
    "latest_fetch_per_url": (PJ.latest_fetch_per_url_job, PJ.LATEST_FETCH_PER_KEY_SQL),
    "fetch_key_collisions": (PJ.fetch_key_collisions_job, PJ.FETCH_KEYS_SHARED_SQL),
    "url_host": (PJ.url_host_job, PJ.URL_HOSTS_SQL),
    "strip_fragment": (PJ.strip_fragment_job, PJ.FETCH_KEYS_SQL),
    "route_pdf": (PJ.route_pdf_job, PJ.PDF_URLS_SQL),
    "mark_visited": (PJ.mark_visited_job, PJ.ATTEMPTED_URLS_SQL),
    "ingest_page_fetches": (PJ.ingest_page_fetches_job, PJ.QUARANTINE_PROBLEMS_SQL),
    "drop_visited": (FJ.drop_visited_job, FJ.UNVISITED_PENDING_SQL),
    "seed_frontier": (FJ.seed_frontier_job, FJ.UNVISITED_SEEDS_SQL),
    "merge_frontier": (FJ.merge_frontier_job, FJ.MERGED_FRONTIER_SQL),
    "next_wave": (FJ.next_wave_job, FJ.OLDEST_UNVISITED_SQL),
    "depth_gate": (FJ.depth_gate_job, FJ.EXPANDABLE_ENTRIES_SQL),
    "plan_fetch_schedule": (FJ.plan_fetch_schedule_job, FJ.HOST_SLOTS_SQL),
    "frontier_depth_report": (FJ.frontier_depth_report_job, FJ.FRONTIER_BY_DEPTH_SQL),
    "fetch_snapshot": (FJ.fetch_snapshot_job, FJ.SNAPSHOT_MATCH_SQL),
    "seed_storability": (FJ.seed_storability_job, FJ.SEED_BLOCKERS_SQL),
    "requeue_lost_urls": (FJ.requeue_lost_urls_job, FJ.LOST_URLS_SQL),
    "article_store_history": (SJ.article_store_history_job, SJ.STORE_HISTORY_SQL),
    "replace_on_keys": (SJ.replace_on_keys_job, SJ.SURVIVING_WRITES_SQL),
    "upsert_articles": (SJ.upsert_articles_job, SJ.MERGED_STORE_SQL),
    "flag_known_content": (SJ.flag_known_content_job, SJ.KNOWN_HASH_WRITES_SQL),
    "article_store_audit": (SJ.article_store_audit_job, SJ.STORE_PROBLEMS_SQL),
    "keyword_scores": (SJ.keyword_scores_job, SJ.CATEGORY_SCORES_SQL),
    "classify_articles": (SJ.classify_articles_job, SJ.RECLASSIFIED_SQL),
    "keyword_hit_counts": (SJ.keyword_hit_counts_job, SJ.KEYWORD_ARTICLE_COUNTS_SQL),
    "mirror_by_category": (SJ.mirror_by_category_job, SJ.PER_SHARD_SURVIVORS_SQL),
    "collapse_whitespace": (TJ.collapse_whitespace_job, TJ.WHITESPACE_RUNS_SQL),
    "strip_symbols": (TJ.strip_symbols_job, TJ.SYMBOLS_STRIPPED_SQL),
    "normalize_text": (TJ.normalize_text_job, TJ.NORMALISED_TEXT_SQL),
    "content_hash": (TJ.content_hash_job, TJ.CONTENT_MD5_SQL),
    "language_confusion": (TJ.language_confusion_job, TJ.DETECTOR_CONFUSION_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _duck(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, base_dir, name):
    job, sql = CASES[name]
    df = job(spark, base_dir)
    cols, want = _duck(base_dir, sql)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == want
