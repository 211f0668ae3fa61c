"""Measures against plain Python, and verdicts on texts made for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sievecraft.llm import quality_rules
from tests.llm.test_operators import LONG, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b", "a b c", "a a a a", "a b c a b c", "x\n\n x\nx\n", "é\x1c# 語<>\x0bz", LONG]
    texts += ["".join(rng.choice(["a", "b", "c ", " ", "\n", "* ", "d e "]) for _ in range(rng.randrange(200))) for _ in range(200)]
    found = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, texts), None).collect()}
    for i, text in enumerate(texts):
        n, *others, repeated = measures(text or "")
        assert tuple(found[i])[1:6] == (n, *others, repeated), text
        assert found[i].base_failed == (n < 50 or 100 * repeated > 50 * n) and found[i].kept != found[i].base_failed


@pytest.fixture(scope="module")
def corpus(spark):
    """Ordinary texts, and as many whose words carry symbols; half of the ordinary ones are trusted."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(w + "*$&"[i % 3] * (i % 2) for w in rng.choices(words, k=150)) for i in range(600)]
    return table(spark, texts), spark.createDataFrame([(i,) for i in range(0, 600, 4)] + [(None,)], "doc_id long")


def test_texts_unlike_the_trusted_ones_are_dropped(corpus):
    docs, trusted = corpus
    kept = quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, trusted)).groupBy(F.col("doc_id") % 2).agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(kept) == {0: 1.0, 1: 0.0}


def test_every_trusted_document_counts(spark):
    """The ratios are those of plain counts over all texts and all trusted ones."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(40)]
    docs, trusted = table(spark, texts), spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    n = 1 << 10
    hashes = [r.h for r in docs.orderBy("doc_id").select(quality_rules.hashes_of(quality_rules.split_words(F.col("text"))).alias("h")).collect()]
    found = [Counter([h % n for h in hs] + [(a ^ b << 1) % n for a, b in zip(hs, hs[1:])]) for hs in hashes]
    corpus, chosen = sum(found, Counter()), sum(found[::2], Counter())
    want = quality_rules.log_ratios([corpus[b] for b in range(n)], [chosen[b] for b in range(n)])
    assert quality_rules.fit_quality(docs, trusted, buckets=n).ratios == want


def test_without_trusted_documents_the_plain_rules_decide(corpus):
    docs, trusted = corpus
    assert quality_rules.fit_quality(docs, trusted.limit(0)) is None


def test_no_python_runs(corpus, capsys):
    docs, trusted = corpus
    quality_rules.judge_quality(docs, quality_rules.fit_quality(docs, trusted)).explain()
    assert "Python" not in capsys.readouterr().out
