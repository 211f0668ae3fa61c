import pytest
from pyspark.sql import functions as F

from sievecraft.functions.text import collapse_whitespace, content_hash, normalize_text, strip_symbols


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).collect()[0]["o"]


@pytest.mark.parametrize("raw, expected", [
    ("Palm - Oil!", "palm  oil!"),
    ("Café_1 (50%)", "café_1 50"),
    (None, ""),
    ("", ""),
    ("climate-change", "climatechange"),
    ("a  b　c​d", "a b cd"),
    ("  Title\t\n", "title"),
    ("ΣΑΣ İ", "σας i̇"),
])
def test_normalize_edge_cases(spark, raw, expected):
    assert _one(spark, normalize_text, raw) == expected


def test_collapse_keeps_ends_and_is_idempotent(spark):
    assert _one(spark, collapse_whitespace, " a \u0085 b\x1c") == " a b "
    assert _one(spark, lambda c: collapse_whitespace(collapse_whitespace(c)), " a  b ") == " a b "


def test_strip_symbols_keeps_case_and_spacing(spark):
    assert _one(spark, strip_symbols, "A - B’s [x] 👍 é") == "A  Bs x  é"


def test_empty_hash(spark):
    assert _one(spark, lambda c: content_hash(normalize_text(c)), None) == "d41d8cd98f00b204e9800998ecf8427e"
