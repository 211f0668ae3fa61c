"""Jobs over the article store and its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.config import UNCATEGORIZED, CurationConfig
from sievecraft.functions.keywords import keywords_in
from sievecraft.functions.urls import strip_fragment
from sievecraft.operators import store as S
from sievecraft.operators.classify import classify, score_rows
from sievecraft.operators.config_tables import constant, taxonomy_map
from sievecraft.operators.history import store_history
from sievecraft.operators.pages import fetch_succeeded, page_features
from sievecraft.plans.frontier_jobs import only_fetches
from sievecraft.sources.tables import ARTICLES, materialize, read_table, scratch_dir, spread
from sievecraft.sources.versioned import VersionedTable

CONFIG = CurationConfig()


def replace_on_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    writes = read_table(spark, base_dir, "article_writes")
    return S.replace_on_keys(writes).select("write_seq", "url", "title", "content", "category", "hash")


def upsert_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the write log into the store and commit the result as a new store version."""
    store = read_table(spark, base_dir, "articles")
    writes = read_table(spark, base_dir, "article_writes")
    table = VersionedTable(spark, scratch_dir(spark, "upsert_articles"), ARTICLES)
    version = table.write(S.upsert_articles(store, writes))
    return table.read(version)


def flag_known_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.flag_known_content(read_table(spark, base_dir, "article_writes"), read_table(spark, base_dir, "articles"))


def mirror_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category shards of the write log, written partitioned by category_key."""
    writes = read_table(spark, base_dir, "article_writes")
    shards = S.mirror_by_category(writes)
    out = scratch_dir(spark, "mirror_by_category")
    from sievecraft.plans.split import write_shards

    write_shards(shards, out)
    return shards.select("category_key", "write_seq", "url", "hash")


def article_store_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    taxonomy = read_table(spark, base_dir, "topic_keywords")
    tax = taxonomy_map(taxonomy)
    return S.article_store_audit(read_table(spark, base_dir, "articles"), sorted(tax) + [UNCATEGORIZED], min_chars=CONFIG.min_chars)


def keyword_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = spread(read_table(spark, base_dir, "articles").select("url", "content"), "url")
    scored = score_rows(store, read_table(spark, base_dir, "topic_keywords"))
    return scored.select("url", F.col("category_name").alias("category"), "score")


def classify_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = spread(read_table(spark, base_dir, "articles").select("url", "content", F.col("category").alias("stored")), "url")
    out = classify(store, read_table(spark, base_dir, "topic_keywords"))
    changed = F.coalesce(F.col("category") != F.col("stored"), F.lit(True))
    return out.select("url", "category", changed.alias("changed"))


def keyword_hit_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (category, keyword): stored articles whose content contains the keyword."""
    taxonomy = read_table(spark, base_dir, "topic_keywords").select("category", "keyword").dropna().distinct()
    words = sorted({r["keyword"] for r in taxonomy.select("keyword").collect()})
    articles = spread(read_table(spark, base_dir, "articles").select("url", "content"), "url")
    found = articles.select(F.explode(keywords_in(F.col("content"), words)).alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    found = found.select(F.get(constant(words, "array<string>"), F.col("k")).alias("keyword"), "n")
    return taxonomy.join(found, "keyword", "left").select("category", "keyword", F.coalesce("n", F.lit(0)).alias("n_articles"))


def article_store_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the store's history and tell of every row when and why it was replaced."""
    history = materialize(store_history(read_table(spark, base_dir, "articles"), read_table(spark, base_dir, "article_writes")), "article_history")
    return history.select("url", "write_seq", "valid_from", "valid_to", "replaced_by", "cause")


def approx_content_length_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of content length per stored category value."""
    store = read_table(spark, base_dir, "articles").where(F.col("content").isNotNull())
    q = F.percentile_approx(F.length("content"), [0.5, 0.9, 0.99], 10000)
    agg = store.groupBy("category").agg(q.alias("q"))
    return agg.select("category", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def refresh_stale_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored articles refetched later with different content (latest later fetch decides)."""
    store = read_table(spark, base_dir, "articles").select("url", F.col("hash").alias("old_hash"), "scraped_date")
    fetches = read_table(spark, base_dir, "page_fetches").where(fetch_succeeded())
    log = fetches.select("fetch_id", strip_fragment(F.col("url")).alias("fetch_key"), "fetched_at")
    later = store.join(log, (log["fetch_key"] == store["url"]) & (log["fetched_at"] > store["scraped_date"]))
    latest = later.groupBy("url", "old_hash").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
    latest = materialize(latest.select("url", "old_hash", F.col("m.fetch_id").alias("fetch_id")), "refetched_articles")
    # Only the fetches chosen above are parsed.
    hashes = page_features(only_fetches(spread(fetches, "fetch_id"), latest)).select("fetch_id", F.col("hash").alias("new_hash"))
    out = latest.join(hashes, "fetch_id").select("url", "old_hash", "new_hash", "fetch_id")
    return out.where(F.col("old_hash").isNull() | (F.col("old_hash") != F.col("new_hash")))


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------

SURVIVING_WRITES_SQL = """
WITH lu AS (SELECT url, max(write_seq) AS m FROM article_writes GROUP BY url),
lh AS (SELECT hash, max(write_seq) AS m FROM article_writes WHERE hash IS NOT NULL GROUP BY hash)
SELECT w.write_seq, w.url, w.title, w.content, w.category, w.hash
FROM article_writes w JOIN lu ON lu.url = w.url AND lu.m = w.write_seq
LEFT JOIN lh ON lh.hash = w.hash
WHERE w.hash IS NULL OR lh.m = w.write_seq
"""

MERGED_STORE_SQL = """
WITH lu AS (SELECT url, max(write_seq) AS m FROM article_writes GROUP BY url),
lh AS (SELECT hash, max(write_seq) AS m FROM article_writes WHERE hash IS NOT NULL GROUP BY hash),
fresh AS (
  SELECT w.url, w.title, w.content, w.category, w.written_at AS scraped_date, w.hash
  FROM article_writes w JOIN lu ON lu.url = w.url AND lu.m = w.write_seq
  LEFT JOIN lh ON lh.hash = w.hash
  WHERE w.hash IS NULL OR lh.m = w.write_seq)
SELECT url, title, content, category, scraped_date, hash FROM articles a
WHERE a.url NOT IN (SELECT url FROM article_writes)
  AND (a.hash IS NULL OR a.hash NOT IN (SELECT hash FROM article_writes WHERE hash IS NOT NULL))
UNION ALL SELECT * FROM fresh
"""

KNOWN_HASH_WRITES_SQL = """
SELECT write_seq, coalesce(hash IN (SELECT hash FROM articles WHERE hash IS NOT NULL), false) AS known
FROM article_writes
"""

STORE_PROBLEMS_SQL = """
WITH cats AS (SELECT DISTINCT category FROM topic_keywords UNION SELECT 'Uncategorized'),
p AS (
  SELECT url, list_filter([
    CASE WHEN hash IS NULL THEN 'null_hash' END,
    CASE WHEN hash IS NOT NULL AND hash <> md5(content) THEN 'hash_mismatch' END,
    CASE WHEN category IS NULL OR category NOT IN (SELECT category FROM cats) THEN 'bad_category' END,
    CASE WHEN content IS NULL OR length(content) < 100 THEN 'short_content' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM articles)
SELECT url, problems FROM p WHERE len(problems) > 0
"""

CATEGORY_SCORES_SQL = """
WITH kw AS (SELECT DISTINCT category, keyword FROM topic_keywords),
cats AS (SELECT DISTINCT category FROM kw)
SELECT a.url, c.category,
  CAST((SELECT count(*) FROM kw WHERE kw.category = c.category AND contains(coalesce(a.content, ''), kw.keyword)) AS INTEGER) AS score
FROM articles a CROSS JOIN cats c
"""

RECLASSIFIED_SQL = """
WITH kw AS (SELECT DISTINCT category, keyword FROM topic_keywords),
s AS (
  SELECT a.url, a.category AS stored, c.category,
    (SELECT count(*) FROM kw WHERE kw.category = c.category AND contains(coalesce(a.content, ''), kw.keyword)) AS score
  FROM articles a CROSS JOIN (SELECT DISTINCT category FROM kw) c),
b AS (
  SELECT url, stored, category, score,
         row_number() OVER (PARTITION BY url ORDER BY score DESC, category DESC) AS rn
  FROM s)
SELECT url, CASE WHEN score > 0 THEN category ELSE 'Uncategorized' END AS category,
  coalesce((CASE WHEN score > 0 THEN category ELSE 'Uncategorized' END) <> stored, true) AS changed
FROM b WHERE rn = 1
"""

KEYWORD_ARTICLE_COUNTS_SQL = """
SELECT t.category, t.keyword,
  (SELECT count(*) FROM articles a WHERE contains(coalesce(a.content, ''), t.keyword)) AS n_articles
FROM (SELECT DISTINCT category, keyword FROM topic_keywords) t
"""

PER_SHARD_SURVIVORS_SQL = r"""
WITH k AS (
  SELECT *, CASE
      WHEN category IS NULL OR regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') = ''
        THEN 'Uncategorized'
      ELSE left(regexp_replace(regexp_replace(
             regexp_replace(category, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'),
             '[\t-\r\x1c-\x1f\x{85}\pZ]+', '_', 'g'), '[\\/:*?"<>|]+', '_', 'g'), 200)
    END AS category_key
  FROM article_writes),
lu AS (SELECT category_key, url, max(write_seq) AS m FROM k GROUP BY 1, 2),
lh AS (SELECT category_key, hash, max(write_seq) AS m FROM k WHERE hash IS NOT NULL GROUP BY 1, 2)
SELECT k.category_key, k.write_seq, k.url, k.hash
FROM k JOIN lu ON lu.category_key = k.category_key AND lu.url = k.url AND lu.m = k.write_seq
LEFT JOIN lh ON lh.category_key = k.category_key AND lh.hash = k.hash
WHERE k.hash IS NULL OR lh.m = k.write_seq
"""

STORE_HISTORY_SQL = """
WITH rows AS (
  SELECT url, hash, CAST(NULL AS BIGINT) AS write_seq, scraped_date AS valid_from FROM articles
  UNION ALL SELECT DISTINCT url, hash, write_seq, written_at FROM article_writes),
later AS (
  SELECT *, min(write_seq) OVER (PARTITION BY url ORDER BY coalesce(write_seq, -1) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS by_url,
    CASE WHEN hash IS NOT NULL THEN
      min(write_seq) OVER (PARTITION BY hash ORDER BY coalesce(write_seq, -1) RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END AS by_hash
  FROM rows)
SELECT l.url, l.write_seq, l.valid_from, w.written_at AS valid_to, w.write_seq AS replaced_by,
  CASE WHEN w.write_seq = l.by_url THEN 'url' WHEN w.write_seq IS NOT NULL THEN 'hash' END AS cause
FROM later l LEFT JOIN (SELECT DISTINCT write_seq, written_at FROM article_writes) w ON w.write_seq = least(l.by_url, l.by_hash)
"""
