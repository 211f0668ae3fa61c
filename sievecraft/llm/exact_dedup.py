"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest with one row per distinct text.  A load
of new documents is reduced to one row per digest, joined to the index by a sort-merge
anti-join that never moves the index, and what is left is appended.  Later loads therefore
cost in proportion to themselves, not to everything seen so far.

Two texts are equal when they are identical after each run of ASCII white space is replaced
by one space.  A null text counts as empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.llm.rows import SPACES, packed
from sievecraft.sources.tables import materialize, read_table, scratch_dir

NO_ID = -(2**63)


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed table (digest, keep_id): the document that stands for each distinct text."""

    spark: SparkSession
    table: str

    @classmethod
    def open(cls, spark: SparkSession, table: str, path: str, buckets: int = 200) -> DigestIndex:
        """Attach the index stored at ``path``, creating it if there is none.

        ``buckets`` must be the number the index was created with.
        """
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (digest, first_id; one row per digest) not yet in the index."""
        buckets = int(self.spark.sql(f"DESCRIBE EXTENDED {self.table}").where("col_name = 'Num Buckets'").first()["data_type"])
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.select("digest", F.col("first_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` (doc_id, text) to the index and say of each row which document stands for its text.

    Returns one row per input row: doc_id, keep_id, group_size (rows of this load with the same
    text), kept, text_sha256.  Within a load the smallest doc_id stands for a text; a text the
    index knew already keeps its earlier document.  Rows without doc_id never stand for a text
    that a numbered document has; a text with only such rows has a null keep_id and they count
    as kept.  Repeated rows get the same answer each.  Other columns are ignored.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups, "digest-groups")
    index.append_new(groups)
    # Written, so that the join below shuffles both sides and a text with very many copies can be
    # split over tasks at run time.
    resolved = materialize(groups.join(index.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size"), "digest-keepers")
    return digests.join(resolved, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder of the shared checkpoint directory."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex.open(spark, f"text_digests_{uuid.uuid4().hex[:12]}", scratch_dir(spark, "digest-index"), buckets)


def drop_exact_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` with one row per distinct text, its columns unchanged.

    Rows are joined on text and id together, so a text with many copies spreads over all tasks.
    Repeated rows of the staying document collapse into one.
    """
    index = index or new_index(docs.sparkSession)
    kept = deduplicate(docs, index).where("kept").select(
        F.col("text_sha256").alias("digest"), F.coalesce("keep_id", F.lit(NO_ID)).alias("id")
    )
    rows = packed(docs).select(
        "row", text_digest(F.col("row.text")).alias("digest"), F.coalesce("row.doc_id", F.lit(NO_ID)).alias("id")
    )
    return rows.join(kept, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("row.*")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the document that stays for its text, from a first load into a new index."""
    return deduplicate(read_table(spark, base_dir, "documents"), new_index(spark))


# One row per document with the smallest id of its text.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
