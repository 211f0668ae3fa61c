"""Ranks within groups beyond the size at which range partitioning samples its input."""

from pyspark.sql import functions as F

from sievecraft.operators.ranking import rank_within


def test_ranks_are_exact_with_a_hot_group_and_extra_columns(spark):
    n = 120_000
    hot = (F.col("id") % 3 == 0)
    rows = spark.range(n).select(
        F.when(hot, -1).otherwise(F.col("id") % 5000).alias("g"), F.xxhash64("id").alias("o"), F.concat(F.lit("text "), "id").alias("extra")
    )
    got = rank_within(rows, ["g"], ["o"]).toPandas()
    assert len(got) == n
    assert (got.sort_values(["g", "o"]).groupby("g").cumcount() == got["rank0"].reindex(got.sort_values(["g", "o"]).index)).all()
    everything = rank_within(rows, [], ["o"]).toPandas().sort_values("o")
    assert everything["rank0"].tolist() == list(range(n))
