"""Jobs over the saved crawl state: frontier, visited set and start list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.config import CurationConfig
from sievecraft.functions.urls import is_pdf, strip_fragment, url_host
from sievecraft.operators import frontier as FR
from sievecraft.operators.pages import collapse_repeats, fetch_succeeded
from sievecraft.operators.quality import with_source_gate
from sievecraft.sources import versioned as V
from sievecraft.sources.tables import materialize, read_table, scratch_dir

CONFIG = CurationConfig()
NEXT_WAVE_N = 1000


def _state(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "pending_urls"), read_table(spark, base_dir, "visited_urls")


def drop_visited_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pending, visited = _state(spark, base_dir)
    return FR.drop_visited(pending, visited).select("queue_id", "url", "depth")


def seed_frontier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FR.seed_frontier(read_table(spark, base_dir, "start_urls"), read_table(spark, base_dir, "visited_urls"))


def merge_frontier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pending, visited = _state(spark, base_dir)
    seeds = FR.seed_frontier(read_table(spark, base_dir, "start_urls"), visited)
    return FR.merge_frontier(pending, seeds)


def next_wave_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next batch to fetch; the remaining frontier is written beside it."""
    pending, visited = _state(spark, base_dir)
    taken, rest = FR.next_wave(pending, visited, NEXT_WAVE_N)
    out = scratch_dir(spark, "next_wave")
    taken.select("queue_id", "url", "depth").write.parquet(f"{out}/wave")
    wave = spark.read.parquet(f"{out}/wave")
    pending.join(wave.select("queue_id"), "queue_id", "left_anti").write.parquet(f"{out}/remaining")
    return wave


def depth_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FR.depth_gate(read_table(spark, base_dir, "pending_urls"), CONFIG.max_depth)


def plan_fetch_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pending, visited = _state(spark, base_dir)
    return FR.plan_fetch_schedule(FR.drop_visited(pending, visited), CONFIG.fetch_delay_s)


def capture_keys(fetches: DataFrame) -> DataFrame:
    """Distinct fetch keys (URL cut at '#') present in the fetch log."""
    return fetches.select(strip_fragment(F.col("url")).alias("fetch_key")).distinct()


def frontier_depth_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pending, visited = _state(spark, base_dir)
    keys = capture_keys(read_table(spark, base_dir, "page_fetches")).withColumn("_cap", F.lit(True))
    seen = visited.select("url").distinct().withColumn("_vis", F.lit(True))
    df = (
        pending.join(seen, "url", "left")
        .join(keys, strip_fragment(pending["url"]) == keys["fetch_key"], "left")
    )
    return df.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count(F.when(F.col("_vis").isNull(), 1)).alias("n_unvisited"),
        F.count(F.when(F.col("_cap"), 1)).alias("n_in_capture"),
    )


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """fetch_key -> fetch_id and ok of its latest fetch (fetched_at, ties: fetch_id)."""
    df = fetches.select(
        strip_fragment(F.col("url")).alias("fetch_key"), "fetch_id", "fetched_at", fetch_succeeded().alias("ok")
    )
    m = F.max(F.struct("fetched_at", "fetch_id", "ok"))
    return df.groupBy("fetch_key").agg(m.alias("m")).select(
        "fetch_key", F.col("m.fetch_id").alias("fetch_id"), F.col("m.ok").alias("ok")
    )


def only_fetches(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of the log whose fetch_id is among ``chosen``, so that no other body is parsed."""
    return fetches.join(chosen.select("fetch_id"), "fetch_id", "left_semi")


def fetch_snapshot(frontier: DataFrame, fetches: DataFrame) -> DataFrame:
    """Frontier rows with the latest fetch of their key: fetch_id, ok and the body when ok.

    The latest fetch per key is chosen on narrow columns (partial aggregation); only the
    chosen fetches' bodies are then joined back by fetch_id.
    """
    latest = latest_fetch(fetches)
    keyed = frontier.withColumn("_key", strip_fragment(F.col("url")))
    matched = keyed.join(latest, keyed["_key"] == latest["fetch_key"], "left").drop("fetch_key", "_key")
    bodies = collapse_repeats(fetches.select("fetch_id", "html"))
    out = matched.join(bodies, "fetch_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return out.withColumn("ok", ok).withColumn("html", F.when(ok, F.col("html")))


def fetch_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pending = read_table(spark, base_dir, "pending_urls")
    snap = fetch_snapshot(pending, read_table(spark, base_dir, "page_fetches"))
    return snap.select("queue_id", "url", "fetch_id", "ok", "html")


def seed_storability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start row, the first reason it can never be stored: repeat, pdf or source."""
    starts = read_table(spark, base_dir, "start_urls").select("position", "url")
    first = starts.groupBy("url").agg(F.min("position").alias("_first"))
    df = starts.join(first, "url").withColumn("host", url_host(F.col("url")))
    df = with_source_gate(df, read_table(spark, base_dir, "allowed_domains"))
    blocker = (
        F.when(F.col("position") > F.col("_first"), F.lit("repeat"))
        .when(is_pdf(F.col("url")), F.lit("pdf"))
        .when(~F.col("source_ok"), F.lit("source"))
    )
    return df.select("position", "url", blocker.alias("blocker"))


def commit_crawl_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit the saved frontier, visited set and store as round 0 of a durable crawl state.

    Returns what the committed round holds, read back from the state folder.
    """
    from sievecraft.plans.crawl import CrawlState

    state = CrawlState(spark, scratch_dir(spark, "commit_crawl_state"))
    pending, visited = _state(spark, base_dir)
    store = read_table(spark, base_dir, "articles")
    state.commit(0, frontier=pending, visited_new=visited, articles_new=store, attempts=None)
    loaded = state.load()
    rows = [
        loaded.frontier.select(F.lit("frontier").alias("table_name"), F.count(F.lit(1)).alias("n_rows")),
        loaded.visited.select(F.lit("visited").alias("table_name"), F.count(F.lit(1)).alias("n_rows")),
        loaded.articles.select(F.lit("articles").alias("table_name"), F.count(F.lit(1)).alias("n_rows")),
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.withColumn("round", F.lit(loaded.round))


def requeue_lost_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put URLs lost to passing errors back into the frontier.

    The new frontier and visited set lie in one folder that counts once its marker is written, so a
    stop between the two writes changes neither.
    """
    pending, visited = _state(spark, base_dir)
    lost = materialize(FR.lost_urls(visited, read_table(spark, base_dir, "page_fetches")), "lost_urls")
    root = scratch_dir(spark, "requeue_lost_urls")
    attempt = V.new_attempt(root, 1)
    for name, df in zip(("pending_urls", "visited_urls"), FR.requeue(pending, visited, lost)):
        df.write.parquet(f"{attempt}/{name}.parquet")
    V.commit(spark, root, 1, attempt)
    return lost.select("url", "fetch_id", "status", "fetch_error")


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------

UNVISITED_PENDING_SQL = """
SELECT queue_id, url, depth FROM pending_urls WHERE url NOT IN (SELECT url FROM visited_urls)
"""

UNVISITED_SEEDS_SQL = """
SELECT url, min(position) AS position, CAST(0 AS INTEGER) AS depth
FROM start_urls WHERE url NOT IN (SELECT url FROM visited_urls) GROUP BY url
"""

MERGED_FRONTIER_SQL = """
WITH s AS (
  SELECT url, min(position) AS pos FROM start_urls
  WHERE url NOT IN (SELECT url FROM visited_urls) GROUP BY url),
e AS (
  SELECT url, depth, 0 AS src, queue_id AS pos FROM pending_urls
  UNION ALL SELECT url, CAST(0 AS INTEGER), 1, pos FROM s),
f AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY src, pos) AS rn FROM e)
SELECT url, depth, row_number() OVER (ORDER BY src, pos) AS rank FROM f WHERE rn = 1
"""

OLDEST_UNVISITED_SQL = """
SELECT queue_id, url, depth FROM pending_urls
WHERE url NOT IN (SELECT url FROM visited_urls) ORDER BY queue_id LIMIT 1000
"""

EXPANDABLE_ENTRIES_SQL = """
SELECT queue_id, url, depth + 1 AS child_depth FROM pending_urls WHERE depth < 3
"""

HOST_SLOTS_SQL = r"""
WITH p AS (
  SELECT queue_id, lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1)) AS host
  FROM pending_urls WHERE url NOT IN (SELECT url FROM visited_urls))
SELECT queue_id, host, row_number() OVER (PARTITION BY host ORDER BY queue_id) - 1 AS slot,
       CAST(row_number() OVER (PARTITION BY host ORDER BY queue_id) - 1 AS DOUBLE) AS offset_s
FROM p
"""

FRONTIER_BY_DEPTH_SQL = """
SELECT depth, count(*) AS n_pending,
  count(*) FILTER (WHERE url NOT IN (SELECT url FROM visited_urls)) AS n_unvisited,
  count(*) FILTER (WHERE split_part(url, '#', 1) IN (SELECT split_part(url, '#', 1) FROM page_fetches)) AS n_in_capture
FROM pending_urls GROUP BY depth
"""

SNAPSHOT_MATCH_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, fetched_at, status, html, fetch_error FROM page_fetches),
l AS (
  SELECT split_part(url, '#', 1) AS k, fetch_id, html,
         coalesce(status BETWEEN 200 AND 299, false) AND fetch_error IS NULL AS ok,
         row_number() OVER (PARTITION BY split_part(url, '#', 1) ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM f)
SELECT p.queue_id, p.url, l.fetch_id, coalesce(l.ok, false) AS ok, CASE WHEN l.ok THEN l.html END AS html
FROM pending_urls p LEFT JOIN l ON l.k = split_part(p.url, '#', 1) AND l.rn = 1
"""

SEED_BLOCKERS_SQL = r"""
SELECT position, url,
  CASE
    WHEN position > min(position) OVER (PARTITION BY url) THEN 'repeat'
    WHEN suffix(lower(url), '.pdf') THEN 'pdf'
    WHEN lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1))
         NOT IN (SELECT domain FROM allowed_domains) THEN 'source'
  END AS blocker
FROM start_urls
"""

LOST_URLS_SQL = """
WITH f AS (SELECT split_part(url, '#', 1) AS k, *, coalesce(status BETWEEN 200 AND 299, false) AND fetch_error IS NULL AS ok FROM page_fetches),
last AS (SELECT k, bool_or(ok) AS ok, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM f GROUP BY k)
SELECT DISTINCT v.url, f.fetch_id, f.status, f.fetch_error
FROM visited_urls v JOIN last ON last.k = split_part(v.url, '#', 1) AND NOT last.ok JOIN f ON f.fetch_id = last.fetch_id
WHERE f.status IS NULL OR f.status < 300 OR f.status > 499 OR f.status IN (408, 429)
"""
