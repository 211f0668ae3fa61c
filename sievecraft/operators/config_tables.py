"""Configuration tables (taxonomy, allow-list, language profiles) on the driver.

They travel with the plan as one constant or one index each, so the plan has the same size however
long they are, and the per-page work needs no shuffle and no join.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constant(value: list, kind: str) -> Column:
    """A list as one constant of SQL type ``kind``."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def taxonomy_map(taxonomy: DataFrame) -> dict[str, list[str]]:
    """category -> distinct keywords."""
    usable = taxonomy.where(F.col("category").isNotNull() & F.col("keyword").isNotNull())
    out: dict[str, list[str]] = {}
    for r in usable.select("category", "keyword").distinct().collect():
        out.setdefault(r["category"], []).append(r["keyword"])
    return {c: sorted(k) for c, k in sorted(out.items())}


def domain_list(domains: DataFrame) -> list[str]:
    """The distinct domains of the allow-list."""
    return sorted(r["domain"] for r in domains.where(F.col("domain").isNotNull()).select("domain").distinct().collect())


def word_weights(profile: DataFrame) -> dict[str, list[tuple[str, int]]]:
    """token -> its (lang, weight) pairs; rows with a null or an empty token are left out."""
    usable = profile.where(F.col("lang").isNotNull() & (F.col("token") != "") & F.col("weight").isNotNull())
    out: dict[str, list[tuple[str, int]]] = {}
    for r in usable.dropDuplicates(["lang", "token"]).select("token", "lang", "weight").collect():
        out.setdefault(r["token"], []).append((r["lang"], int(r["weight"])))
    return out
