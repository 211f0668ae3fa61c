"""Language detection from weighted token profiles.

Content is split on single spaces; each language scores the sum of its token weights over
every token occurrence; the best score wins, ties go to the greatest language code, and a
zero score leaves the language undetermined (NULL).

It is a per-row expression (no shuffle, no join), so it runs map-side next to the HTML pass,
whatever the size of the profile.  The profile is a configuration table that every worker holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievecraft.functions.profiles import best_language
from sievecraft.operators.config_tables import word_weights


def detect_language(df: DataFrame, profile: DataFrame, *, content_col: str = "content", out_col: str = "lang") -> DataFrame:
    """Add ``out_col`` with the detected language of ``content_col``."""
    return df.withColumn(out_col, best_language(F.col(content_col), word_weights(profile)))
