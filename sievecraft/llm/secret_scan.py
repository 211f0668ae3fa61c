"""Find secrets in texts: known token forms, and values whose guess cost says "password".

Three patterns find assignments of long values to names like ``password``, access keys and long
hexadecimal strings.  Values after other credential words are judged by what it would cost to
guess them: dynamic programming finds the cheapest way to spell a value as known words, dates,
repeats, keyboard walks and spans that need brute force.  Expensive values are secrets, cheap
ones ordinary text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sievecraft.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Words that announce a credential, and the value after them.  They may end a longer name, after an
# underscore or a change from lower to upper case.
HINTS = ("pass", "pwd", "secret", "token", "credential", "login", "auth", "key", "pin")
CONTEXT = re.compile(
    r"(?:(?<![a-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|login|auth|(?:api|access|private)?[_ -]?key)\b"
    r"[\"']?\s{0,3}(?:is\b|[:=]|=>|->)\s{0,3}[\"'“‘]?([^\s\"'“”‘’]{8,})", re.I | re.A
)
TRAILING = ".,;:!?)]}>"
# log10 of the guesses beyond which a value counts as a secret.
STRONG = 10.0
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
LEET = str.maketrans("013457@$!", "oleastasi")
LONGEST_WORD = 30


def brute_cost(char: str) -> float:
    """log10 of the characters one would try in this one's place."""
    return math.log10(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 200)


def _next_on_a_row(a: str, b: str) -> bool:
    return any(a in row and b in row and abs(row.index(a) - row.index(b)) == 1 for row in ROWS)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``.

    ``ranks`` gives known words their place by frequency.  Each further segment doubles the cost,
    for the ways to combine them.
    """
    lowered, n = value.lower(), len(value)
    if len(lowered) != n:
        lowered = value
    plain = lowered.translate(LEET)
    # Runs of equal characters and of neighbours on a keyboard row or in the alphabet, by their start.
    best = [0.0] + [math.inf] * n
    spans: dict[int, list[tuple[int, float]]] = {}
    for kind, joined in (("repeat", lambda a, b: a == b), ("walk", _next_on_a_row)):
        start = 0
        for i in range(1, n + 1):
            if i == n or not joined(lowered[i - 1], lowered[i]):
                if i - start >= 3:
                    first = brute_cost(value[start]) if kind == "repeat" else math.log10(47)
                    spans.setdefault(start, []).append((i, first + math.log10(i - start)))
                start = i
    for m in DATE.finditer(value):
        spans.setdefault(m.start(), []).append((m.end(), math.log10(120 * (365 if m.end() - m.start() > 4 else 1))))
    split = math.log10(2)
    for i in range(n):
        here = best[i]
        # Brute force goes on character by character.
        best[i + 1] = min(best[i + 1], here + brute_cost(value[i]))
        for end, cost in spans.get(i, ()):
            best[end] = min(best[end], here + split + cost)
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = ranks.get(lowered[i:end])
            changed = 0.0
            if rank is None:
                rank, changed = ranks.get(plain[i:end]), 1.0
            if rank is not None:
                case = 0.0 if value[i:end] == lowered[i:end] else split if value[i + 1 : end] == lowered[i + 1 : end] else 2 * split
                best[end] = min(best[end], here + split + math.log10(rank + 1) + case + changed)
    return best[n]


def find_secrets(text: str, cost) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive, ordered by start, then kind.

    ``cost`` gives a value's guess cost.  Guessed spans never overlap those of the patterns.
    """
    lowered = text.lower()
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if any(n in lowered for n in NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if any(h in lowered for h in HINTS):
        base = list(found)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(TRAILING)
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) >= 8 and not any(a < end and start < b for a, b, _ in base) and cost(value) >= STRONG:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def common_words(docs: DataFrame, most: int = 20_000) -> dict[str, int]:
    """The most frequent words of three letters or more in ``docs`` (text), by rank from 1."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]{3,30}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()
    return {r["word"]: i + 1 for i, r in enumerate(top)}


def scan_secrets(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """doc_id and ``found``, an array of (start, end, kind), for every row's whole text.

    Null and empty texts have none.  Repeated rows are scanned each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cost = lru_cache(10_000)(lambda value: guess_cost(value, shared.value))
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t or "", cost)] for t in texts])

    return docs.select("doc_id", scan("text").alias("found"))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, base_dir, "documents")
    found = scan_secrets(docs, common_words(docs))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
