"""Jobs over the shared document corpus: normalisation, hashing and detector accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.functions.text import collapse_whitespace, content_hash, normalize_text, strip_symbols
from sievecraft.operators.language import detect_language
from sievecraft.sources.tables import read_table, spread


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "documents"), "doc_id")


def collapse_whitespace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents(spark, base_dir).select("doc_id", collapse_whitespace(F.col("text")).alias("out"))


def strip_symbols_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents(spark, base_dir).select("doc_id", strip_symbols(F.col("text")).alias("out"))


def normalize_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents(spark, base_dir).select("doc_id", normalize_text(F.col("text")).alias("content"))


def content_hash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents(spark, base_dir).select("doc_id", content_hash(normalize_text(F.col("text"))).alias("hash"))


def language_confusion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(labelled lang, predicted lang, n) of the profile detector over the documents."""
    docs = documents(spark, base_dir).select("doc_id", "lang", normalize_text(F.col("text")).alias("content"))
    profile = read_table(spark, base_dir, "language_words")
    pred = detect_language(docs, profile, out_col="predicted")
    return pred.groupBy("lang", "predicted").agg(F.count(F.lit(1)).alias("n"))


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------

WHITESPACE_RUNS_SQL = r"""
SELECT doc_id, regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g') AS out FROM documents
"""

SYMBOLS_STRIPPED_SQL = r"""
SELECT doc_id,
  regexp_replace(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), '[^\pL\pN_ .,!?]', '', 'g') AS out
FROM documents
"""

NORMALISED_TEXT_SQL = r"""
SELECT doc_id, lower(trim(regexp_replace(regexp_replace(coalesce(text, ''),
  '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), '[^\pL\pN_ .,!?]', '', 'g'), ' ')) AS content
FROM documents
"""

CONTENT_MD5_SQL = r"""
SELECT doc_id, md5(lower(trim(regexp_replace(regexp_replace(coalesce(text, ''),
  '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), '[^\pL\pN_ .,!?]', '', 'g'), ' '))) AS hash
FROM documents
"""

DETECTOR_CONFUSION_SQL = r"""
WITH d AS (
  SELECT doc_id, lang, lower(trim(regexp_replace(regexp_replace(coalesce(text, ''),
    '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'), '[^\pL\pN_ .,!?]', '', 'g'), ' ')) AS content
  FROM documents),
w AS (SELECT DISTINCT lang AS plang, token, weight FROM language_words),
t AS (SELECT doc_id, unnest(string_split(content, ' ')) AS token FROM d),
s AS (SELECT t.doc_id, w.plang, sum(w.weight) AS score FROM t JOIN w ON w.token = t.token GROUP BY 1, 2),
b AS (SELECT doc_id, plang, score, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, plang DESC) AS rn FROM s),
p AS (SELECT d.doc_id, d.lang, CASE WHEN b.score > 0 THEN b.plang END AS predicted
      FROM d LEFT JOIN b ON b.doc_id = d.doc_id AND b.rn = 1)
SELECT lang, predicted, count(*) AS n FROM p GROUP BY 1, 2
"""
