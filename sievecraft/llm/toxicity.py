"""Toxicity scores from a learned lexicon, misspellings included, with regard to quotation.

The lexicon holds terms that stand in toxic documents far more often than chance allows.  Each
word of a text runs through the intersection of the lexicon's trie with Levenshtein automata of
its terms, so a term is found with one letter wrong, missing or too many.  The automaton's
states are made as words reach them and kept.  Letters around a single digit or sign are also
tried as one word, so a term is found with a letter written as one.

Quotation is told from abuse: a term between quotation marks, which are paired over the whole
text, or right after a reporting word counts as quoted.  The score is a logistic function of the finds of each kind.

The lexicon and the function are fitted on a sample of labelled documents of bounded size;
every row is scored over its whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sievecraft.llm.rows import fold
from sievecraft.sources.tables import materialize, read_table

LETTERS = re.compile(r"[^\W\d_]+")
# Letters and the digit or sign that parts them from the next letters.
PARTED = re.compile(r"(?<![^\W\d_])([^\W\d_]++(?:[\d_]|[^\w\s]))(?=([^\W\d_]++))")
FUZZY_FROM = 5  # letters; shorter terms must match exactly
CLOSING = {'"': '"', "“": "”", "„": "“”", "«": "»"}  # by opening mark
MARKS = re.compile("[\"“”„«»]")
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|word|term|slur)\b")
# Finds of a kind: exact, misspelled, exact but quoted, misspelled but quoted.
PRIOR = np.array([2.0, 1.0, 0.3, 0.1])


class Lexicon:
    """Finds terms within one edit of a word."""

    MOST_STATES = 100_000

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # 0: no term ends here, 1: exact matches only, 2: misspellings too
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.ends)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][letter]
            self.ends[node] = 2 if len(term) >= FUZZY_FROM else 1
        self.reset()

    def reset(self) -> None:
        start = frozenset([(0, 0)])
        self.states: dict[frozenset, int] = {start: 0, frozenset(): 1}
        self.sets = [start, frozenset()]
        self.steps: list[dict[str, int]] = [{}, {}]
        self.kinds = [self._kind(start), 0]

    def _kind(self, state: frozenset) -> int:
        """1 if a term ends here exactly, 2 if one ends with an edit, else 0."""
        if any(errors == 0 and self.ends[node] for node, errors in state):
            return 1
        near = any(self.ends[node] == 2 for node, _ in state) or any(
            self.ends[child] == 2 for node, errors in state if errors == 0 for child in self.children[node].values()
        )
        return 2 if near else 0

    def _step(self, at: int, letter: str) -> int:
        reached = set()
        for node, errors in self.sets[at]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], errors))
            if errors == 0:
                reached.add((node, 1))  # a letter too many
                for child in self.children[node].values():
                    reached.add((child, 1))  # a wrong letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a letter missing
        state = frozenset((n, e) for n, e in reached if e == 0 or (n, 0) not in reached)
        if state not in self.states:
            self.states[state] = len(self.sets)
            self.sets.append(state)
            self.steps.append({})
            self.kinds.append(self._kind(state))
        self.steps[at][letter] = self.states[state]
        return self.states[state]

    def kind_of(self, word: str) -> int:
        """1 for a term, 2 for a word one edit away from a term, else 0."""
        if len(self.sets) > self.MOST_STATES:
            self.reset()
        at = 0
        for letter in word:
            to = self.steps[at].get(letter)
            at = self._step(at, letter) if to is None else to
            if at == 1:
                return 0
        return self.kinds[at]


class KnownWords(dict):
    """Kinds of the words met so far, up to a fixed number."""

    MOST = 500_000

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = kind = self.lexicon.kind_of(word)
        return kind


def quotations(text: str) -> list[tuple[int, int]]:
    """Spans between paired quotation marks.  A mark that is never closed opens nothing."""
    spans, opened = [], {}
    for m in MARKS.finditer(text):
        mark, at = m[0], m.start()
        before, after = text[at - 1 : at], text[at + 1 : at + 2]
        closes = next((o for o in opened if mark in CLOSING[o]), None)
        # A straight mark between a space and a word opens anew: the one before it was a stray.
        if closes and not (mark == '"' and (before.isspace() and after.isalnum())):
            spans.append((opened.pop(closes), at))
        elif mark in CLOSING and not (mark == '"' and before.isalnum()):  # as after inches
            opened[mark] = at
    return spans


def is_quoted(text: str, start: int, end: int, quoted: list[tuple[int, int]]) -> bool:
    """Whether the find at start..end stands in one of the ``quoted`` spans or right after a reporting word."""
    return any(a < start and end <= b for a, b in quoted) or bool(REPORTING.search(text[max(0, start - 25) : start]))


def count_finds(text: str, known: KnownWords) -> list[int]:
    """Finds in a text: exact, misspelled, and both kinds again where they are quoted."""
    lowered = text.lower()
    spans = []
    if any(map(known.__getitem__, LETTERS.findall(lowered))):
        spans = [(*m.span(), kind) for m in LETTERS.finditer(lowered) if (kind := known[m[0]])]
    if any(known[a + b] for a, b in PARTED.findall(lowered)):
        found = {s[0] for s in spans}
        for m in PARTED.finditer(lowered):
            # Where one side is a find by itself, the sign only stands beside it.
            if (kind := known[m[1] + m[2]]) and not found & {m.start(1), m.start(2)}:
                spans.append((m.start(1), m.end(2), kind))
                found.add(m.start(2))
    finds = [0, 0, 0, 0]
    if spans:
        quoted = quotations(lowered)
        for start, end, kind in spans:
            finds[kind - 1 + 2 * is_quoted(lowered, start, end, quoted)] += 1
    return finds


def find_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` (any columns, text) with ``finds``, the counts of each kind in the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @pandas_udf("array<int>")
    def finds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = KnownWords(Lexicon(shared.value))
        for texts in batches:
            yield pd.Series([count_finds(t or "", known) for t in texts])

    return docs.withColumn("finds", finds("text"))


def learn_lexicon(sample: DataFrame, most_terms: int = 2000) -> list[str]:
    """Terms of toxic documents that chance does not explain, from ``sample`` (text, toxic).

    Near copies would make every word of a toxic text look like a term, so documents with the same
    few smallest term hashes count once.  A term is kept if its documents' likelihood ratio beats
    the number of terms tried and most of its documents are toxic.
    """
    docs = sample.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("terms"))
    docs = docs.withColumn("mark", F.slice(F.sort_array(F.transform("terms", lambda t: F.xxhash64(t))), 1, 4)).dropDuplicates(["mark", "toxic"])
    docs = materialize(docs.drop("mark"), "toxicity-terms")
    rate, = docs.agg(F.avg("toxic")).first()
    if not rate or rate == 1:
        return []
    n, toxic = F.col("n"), F.col("n_toxic")
    share = toxic / n
    gain = toxic * F.log(share / rate) + F.when(share < 1, (n - toxic) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    counts = docs.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic")
    )
    tried = counts.where("n > 1").count()
    found = counts.where("n_toxic > 1").withColumn("gain", gain).where((share > 0.7) & (F.col("gain") > math.log(max(tried, 2)) + 1))
    return [r["term"] for r in found.orderBy(F.desc("gain"), "term").limit(most_terms).collect()]


def fit_toxicity(labelled: DataFrame, sample_docs: int = 20_000) -> dict:
    """Lexicon and weights, from (doc_id, text, toxic); rows with a null text or label are left out.

    About ``sample_docs`` documents are used, by a hash of their id.  The weights stay near those
    that any lexicon would start with unless the documents say otherwise, and are never negative.
    """
    usable = labelled.where("text is not null and toxic is not null")
    share = min(1.0, sample_docs / max(1, usable.count()))
    sample = materialize(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(max(1, round(1e6 * share)))).select(
        "text", F.col("toxic").cast("int").alias("toxic")), "toxicity-sample")
    terms = learn_lexicon(sample)
    finds = find_terms(sample, terms).select("toxic", "finds").toPandas()
    x = np.log2(1 + np.array(finds["finds"].tolist(), float).reshape(-1, 4))
    y = finds["toxic"].to_numpy(float)
    weights, bias = PRIOR.copy(), -3.0
    for _ in range(500):  # gradient ascent with a pull towards the prior
        off = y - 1 / (1 + np.exp(-(x @ weights + bias)))
        scale = max(1.0, len(y))
        weights = np.maximum(0, weights + 2.0 * (x.T @ off / scale * 4 - 0.01 * (weights - PRIOR)))
        bias += 2.0 * (off.sum() / scale - 0.005 * (bias + 3.0))
    return {"terms": terms, "weights": weights.tolist(), "bias": float(min(bias, -1.0))}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.7) for every row, from its text alone.

    Null and empty texts get the score of a text without finds.  Repeated rows are scored each;
    other columns are ignored.
    """
    sums = sum((F.log2(1 + F.col("finds")[i]) * w for i, w in enumerate(model["weights"])), F.lit(model["bias"]))
    scored = find_terms(docs.select("doc_id", "text"), model["terms"]).select("doc_id", (1 / (1 + F.exp(-sums))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones in two of three doc_id folds."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    labelled = docs.select("doc_id", "text").where(~held_out).join(labels.select("doc_id", "toxic").where(~held_out), "doc_id")
    return score_toxicity(docs, fit_toxicity(labelled)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
