"""URL host, fragment keys and RFC 3986 link resolution."""

import pytest
from pyspark.sql import functions as F

from sievecraft.functions.urls import strip_fragment


def test_strip_fragment_idempotent(spark):
    df = spark.createDataFrame([("a#b#c",), ("x",), ("#",)], "u string")
    got = [r.k for r in df.select(strip_fragment(strip_fragment(F.col("u"))).alias("k")).collect()]
    assert got == ["a", "x", ""]


def test_source_gate_suffix(spark, base_dir):
    from sievecraft.plans.page_jobs import source_gate_suffix_job

    domains = {r.domain for r in spark.read.parquet(f"{base_dir}/allowed_domains.parquet").collect()}
    for r in source_gate_suffix_job(spark, base_dir).collect():
        name = r.host.split("@")[-1].split(":")[0]
        assert r.passes_exact == (r.host in domains)
        assert r.passes_suffix == any(name == d or name.endswith("." + d) for d in domains)
        assert not r.passes_exact or r.passes_suffix
