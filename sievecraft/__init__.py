"""sievecraft: build a topical, categorised text corpus from crawled web pages with Spark.

The library turns a captured fetch log into clean articles: it extracts title, text and
links from HTML, normalises the text, classifies it against a keyword taxonomy, gates it by
language, source, duplicate and length, keeps an article store keyed by URL and content
hash, expands a depth-limited crawl frontier wave by wave, and splits any table into
per-category shards.  Every job is a DataFrame plan; Python runs only in small,
Arrow-batched helpers (HTML entity decoding) and in the optional HTTP and SQLite sources.
"""

from sievecraft.config import CurationConfig

__all__ = ["CurationConfig"]
