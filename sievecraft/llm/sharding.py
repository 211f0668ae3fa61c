"""Put documents into shards of equal row count, with copies of a text together where they fit.

Large groups of copies are placed first, the largest ahead: each goes to the fullest shard that
still holds all of it, and one that fits nowhere fills the emptiest shards in turn.  A group is
large from a fixed part of a shard on, so there are only so many for each shard.  All other rows
stand in one line, copies side by side, which is cut where shards are full; so at most one small
group is cut for each shard.  Every shard ends with the same number of rows, give or take one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sievecraft.llm.rows import numbered
from sievecraft.sources.tables import materialize, read_table

OVERHEAD = 16
# Groups of more than this part of a shard are placed one by one.
LARGE = 1 / 16


def pack_groups(counts: list[int], sizes: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Places for groups of so many rows in shards of so many slots, and the slots taken in each shard.

    A place (start, shard, slot) holds from the row ``start`` on, counted over all groups in their order.
    """
    first, taken, places = np.cumsum([0, *counts]), np.zeros_like(sizes), []
    for group in sorted(range(len(counts)), key=lambda g: -counts[g]):
        start, left = int(first[group]), counts[group]
        while left:
            free = sizes - taken
            fits = np.nonzero(free >= left)[0]
            shard = int(fits[free[fits].argmin()] if len(fits) else free.argmax())
            places.append((start, shard, int(taken[shard])))
            n = min(left, int(free[shard]))
            taken[shard] += n
            start, left = start + n, left - n
    return sorted(places), taken


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """A shard and a slot for every row of ``docs``, copies of a text together where they fit.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard (0 to shards - 1),
    slot (gapless from 0 in each shard).  Row counts of shards differ by one at most.  A null text
    counts as empty; copies larger than a shard's room are spread.  Repeated rows are copies of each other.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.xxhash64("doc_id").alias("mark"), F.monotonically_increasing_id().alias("row"),
    ), "shard-rows")
    same = ["text_hash", "text_crc32", "size"]
    total = rows.count()
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)])
    large = rows.groupBy(*same).count().where((F.col("count") > 1) & (F.col("count") > LARGE * total / shards)).collect()  # a few for each shard
    places, taken = pack_groups([r["count"] for r in large], sizes)
    # The line of all other rows goes on where the large groups end in each shard.
    ends = np.cumsum(sizes - taken)
    places_of_line = [(int(end - size + used), s, int(used)) for s, (end, size, used) in enumerate(zip(ends, sizes, taken)) if used < size]
    firsts = np.cumsum([0, *(r["count"] for r in large)])
    groups = rows.sparkSession.createDataFrame(
        [(*(r[c] for c in same), int(n)) for r, n in zip(large, firsts)], "text_hash long, text_crc32 long, size long, first long"
    )
    grouped = materialize(rows.join(F.broadcast(groups), same, "left"), "shard-groups")
    in_groups = numbered(grouped.where("first is not null"), ["first"], "mark", ties=("row",)).withColumn("place", F.col("first") + F.col("place"))
    in_line = numbered(grouped.where("first is null"), [], "text_hash", ties=("text_crc32", "size", "mark", "row"))
    return in_groups.withColumn("at", slot_of(places)("place")).unionByName(in_line.withColumn("at", slot_of(places_of_line)("place"))).select(
        "doc_id", "size", "text_crc32", "at.shard", "at.slot"
    )


def slot_of(places: list[tuple[int, int, int]]):
    """A function that gives row numbers their shard and slot, from places (start, shard, slot) in order."""
    starts, shards, slots = np.array(places, np.int64).reshape(-1, 3).T

    @pandas_udf("shard int, slot long")
    def slot(number: pd.Series) -> pd.DataFrame:
        n = number.to_numpy(np.int64)
        at = np.searchsorted(starts, n, side="right") - 1
        return pd.DataFrame({"shard": shards[at].astype("int32"), "slot": slots[at] + n - starts[at]})

    return slot


def shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards with equal row counts."""
    return shard_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
