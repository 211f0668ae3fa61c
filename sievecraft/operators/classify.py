"""Keyword classification against a taxonomy of (category, keyword) rows.

A category scores the number of its distinct keywords that occur in the content as
substrings (case-sensitive, no word boundaries).  The best score wins, ties go to the
greatest category name, and an all-zero score is 'Uncategorized'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievecraft.config import UNCATEGORIZED
from sievecraft.functions.keywords import keywords_in
from sievecraft.operators.config_tables import constant, taxonomy_map


def category_scores(content: Column, taxonomy: dict[str, list[str]]) -> Column:
    """array<struct<score, category>> with the categories that have a keyword in ``content``."""
    categories: dict[str, list[str]] = {}
    for category, keywords in taxonomy.items():
        for k in dict.fromkeys(keywords):
            categories.setdefault(k, []).append(category)
    listed = constant(list(categories.values()), "array<array<string>>")
    hits = F.flatten(F.transform(keywords_in(content, list(categories)), lambda k: F.get(listed, k)))

    def counted(names: Column) -> Column:
        return F.transform(F.array_distinct(names), lambda c: F.struct(
            F.size(F.filter(names, lambda n: n == c)).alias("score"), c.alias("category")
        ))

    # The one-element array binds the hits once for all categories.
    return F.transform(F.array(hits), counted)[0]


def classify_expr(content: Column, taxonomy: dict[str, list[str]]) -> Column:
    return F.coalesce(F.array_max(category_scores(content, taxonomy))["category"], F.lit(UNCATEGORIZED))


def classify(df: DataFrame, taxonomy: DataFrame, *, content_col: str = "content", out_col: str = "category") -> DataFrame:
    """Add ``out_col`` with the winning category of ``content_col``."""
    return df.withColumn(out_col, classify_expr(F.col(content_col), taxonomy_map(taxonomy)))


def score_rows(df: DataFrame, taxonomy: DataFrame, *, content_col: str = "content") -> DataFrame:
    """One row per input row and taxonomy category, with its keyword score."""
    listed = taxonomy_map(taxonomy)
    scored = df.withColumn("_found", category_scores(F.col(content_col), listed))
    rows = scored.withColumn("_c", F.explode(constant(list(listed), "array<string>")))
    score = F.get(F.filter("_found", lambda s: s["category"] == F.col("_c")), F.lit(0))["score"]
    return rows.select(*df.columns, F.col("_c").alias("category_name"), F.coalesce(score, F.lit(0)).alias("score"))
