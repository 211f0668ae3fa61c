"""Ranks within groups (or over a whole table) that do not put a group on one task.

A window partitioned by a hot key sends all of that key's rows to one task, and a window
with no partition sends the whole table there.  Here rows are range-partitioned on the
group and order columns together, so a large group spans several partitions; each row's
position inside its partition comes from the monotonically increasing id of the sorted
partition; and the rows of the same group in earlier partitions are added as an offset,
from a small table with one row per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievecraft.sources.tables import materialize


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "rank0") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group by ``order_cols``.

    The order columns must make the order total within a group.
    """
    spark = df.sparkSession
    keys = list(group_cols) + list(order_cols)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Written once: both readers below must see the same partitions, and Spark would otherwise
    # prune, sample and sort them anew for each.
    sorted_df = materialize(
        df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranks",
    )
    g = list(group_cols)
    runs = sorted_df.groupBy("_pid", *g).agg(F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if g else (
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = sorted_df.join(F.broadcast(runs.select("_pid", *g, "_m0", "_off")) if not g else runs.select("_pid", *g, "_m0", "_off"), ["_pid", *g])
    return joined.withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")).drop("_pid", "_mid", "_m0", "_off")
