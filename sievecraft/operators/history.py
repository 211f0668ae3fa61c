"""Everything the article store ever held, and any past state of it.

The store starts as a table of articles and takes a log of writes.  A write replaces every earlier
row that shares its url or its hash.  For each row, the write that replaced it is the earlier of the
next one with its url and the next one with its hash.  Next ones are found by numbering the writes of
each key and joining neighbours, so a key that holds most of the writes spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievecraft.operators.ranking import rank_within
from sievecraft.sources.tables import materialize


def next_writes(writes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The first write of each value of ``key``, and for every later one the write before it.

    ``writes`` has write_seq (unique), written_at and the key; rows without the key have no part.
    Returns (key, next) and (write_seq, next), where next is a struct of write_seq and written_at.
    """
    ranked = materialize(rank_within(writes.where(F.col(key).isNotNull()).select(key, "write_seq", "written_at"), [key], ["write_seq"]), "write-ranks")
    following = F.struct("write_seq", "written_at").alias(f"next_{key}")
    first = ranked.where("rank0 = 0").select(key, following)
    after = ranked.select(key, (F.col("rank0") - 1).alias("rank0"), following)
    return first, ranked.select(key, "rank0", "write_seq").join(after, [key, "rank0"]).select("write_seq", f"next_{key}")


def store_history(articles: DataFrame, writes: DataFrame) -> DataFrame:
    """Every row of ``articles`` and every write, with what replaced it.

    Returns url, title, content, category, hash, write_seq (null for articles), valid_from, valid_to,
    replaced_by (write_seq) and cause ('url' or 'hash'; 'url' if both).  The last three are null for
    rows still in the store.  A write delivered twice counts once.
    """
    writes = writes.dropDuplicates(["write_seq"])
    keys = materialize(writes.select("write_seq", "url", "hash", "written_at"), "write-keys")
    first_url, after_url = next_writes(keys, "url")
    first_hash, after_hash = next_writes(keys, "hash")
    text = ["url", "title", "content", "category", "hash"]
    stored = articles.select(*text, F.lit(None).cast("long").alias("write_seq"), F.col("scraped_date").alias("valid_from")).join(
        first_url, "url", "left").join(first_hash, "hash", "left")
    written = writes.select(*text, "write_seq", F.col("written_at").alias("valid_from")).join(
        after_url, "write_seq", "left").join(after_hash, "write_seq", "left")
    rows = stored.unionByName(written).withColumn("by", F.least("next_url", "next_hash"))
    cause = F.when(F.col("by").isNotNull(), F.when(F.col("next_url.write_seq") == F.col("by.write_seq"), "url").otherwise("hash"))
    return rows.select(
        *text, "write_seq", "valid_from", F.col("by.written_at").alias("valid_to"), F.col("by.write_seq").alias("replaced_by"), cause.alias("cause"),
    )


def store_as_of(history: DataFrame, write_seq: int | Column) -> DataFrame:
    """The rows of the store right after the write ``write_seq``."""
    came = F.col("write_seq").isNull() | (F.col("write_seq") <= write_seq)
    return history.where(came & (F.col("replaced_by").isNull() | (F.col("replaced_by") > write_seq)))
