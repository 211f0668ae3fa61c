"""Quality rules for texts, in built-in functions only.

Two plain rules catch texts that are too short or mostly repeat themselves.  All others are judged
by their words: each word and each pair of neighbours is hashed into a bucket, and a bucket's
log-likelihood ratio says how much likelier it is in trusted documents than in the whole corpus.
The mean ratio of a text, whatever its length, must reach a threshold.  The threshold comes from the
scores of all trusted documents, each under ratios learned from the other folds of them.  So the same
table always gives the same verdicts and none are drawn by lot.

Every text counts in the corpus, and every trusted document in the ratios and the threshold.  Trusted
documents are found by a join that moves two bytes a word instead of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievecraft.llm.rows import SPACES, WORD
from sievecraft.sources.tables import materialize, read_table

BUCKETS = 1 << 16  # at most: a bucket's number fits into two bytes
FOLDS = 4
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of a text's words
SYMBOL = r"[#*$%&|<>]"
PLACE_BITS = 28  # more than any text has words
# How far below the trusted documents' mean score a text may be, in their standard deviations.
SPREADS = 5.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return bound(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def window_marks(hashes: Column, window: int = 3) -> Column:
    """A sorted number for every window of so many words: part of its hash, then its place in the text."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - window, F.lit(0)))
    marks = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))
    return F.sort_array(marks)


def repeated_words(hashes: Column, marks: Column, window: int = 3) -> Column:
    """Words that stand in a window of ``window`` words found twice or more in the text.

    ``marks`` are the text's ``window_marks``: windows that may be equal are neighbours there.  Only these
    are sorted again by their whole hashes.  Each repeated window then adds those of its words that
    the one before it in the text doesn't hold.
    """
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS), F.lit(False))

    def whole(mark: Column) -> Column:
        i = mark.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        return F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]).alias("h"), i.alias("i"))

    def repeated(windows: Column) -> Column:
        return F.sort_array(F.transform(F.filter(windows, lambda w, i: F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False)) | F.coalesce(
            w["h"] == F.get(windows, i + 1)["h"], F.lit(False)
        )), lambda w: w["i"]))

    likely = F.filter(marks, lambda m, i: same(m, F.get(marks, i - 1)) | same(m, F.get(marks, i + 1)))
    covered = F.aggregate(
        bound(F.sort_array(F.transform(likely, whole)), repeated), F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda at, i: F.struct((at["n"] + F.least(F.lit(window), i - at["last"])).alias("n"), i.alias("last")), lambda at: at["n"],
    )
    return F.when(F.size(hashes) > window, covered).otherwise(0)


def per_word(hashes: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the buckets of each word and of its pair with the next word (null after the last)."""
    def both(word: Column, following: Column) -> Column:
        return use(word, word.bitwiseXOR(F.shiftleft(following, 1)))

    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), both)


def bucket(h: Column, buckets: int) -> Column:
    """The bucket of a hash; ``buckets`` is a power of two."""
    return h.bitwiseAND(F.lit(buckets - 1).cast("long")).cast("int")


def mean_ratio(hashes: Column, ratios: list[list[float]], fold: Column) -> Column:
    """Mean ratio of a text's words and pairs under the ratios of its ``fold``; 0 for a text without any."""
    # One text is a smaller constant than thousands of numbers, and is read once.
    listed, n = F.split(F.lit(" ".join(f"{r:.4f}" for one in ratios for r in one)), " ").cast("array<double>"), len(ratios[0])
    start = fold * n
    sums = per_word(hashes, lambda word, pair: F.get(listed, start + bucket(word, n)) + F.coalesce(F.get(listed, start + bucket(pair, n)), F.lit(0.0)))
    return F.when(F.size(hashes) > 0, F.aggregate(sums, F.lit(0.0), lambda a, b: a + b) / (2 * F.size(hashes) - 1)).otherwise(0.0)


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios by bucket and the score that a text must reach."""

    ratios: list[float]
    threshold: float

    def score(self, hashes: Column) -> Column:
        return mean_ratio(hashes, [self.ratios], F.lit(0))


def log_ratios(counts: list[int], trusted: list[int]) -> list[float]:
    """The log-likelihood ratio of each bucket, from its counts in the corpus and in trusted documents.

    The corpus' own frequencies smooth the trusted ones, so an unseen bucket is unlikely but possible.
    """
    total, total_trusted, n = sum(counts), sum(trusted), len(counts)
    expected = [(c + 0.5) / (total + 0.5 * n) for c in counts]
    return [math.log((t + n * e) / (total_trusted + n) / e) for t, e in zip(trusted, expected)]


def fit_quality(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> QualityModel | None:
    """A model from all ``docs`` (doc_id, text) and the ids of all ``trusted`` ones (doc_id); None without any.

    Rows without doc_id are part of the corpus, but never trusted.
    """
    words = docs.select("doc_id", hashes_of(split_words(F.coalesce("text", F.lit("")))).alias("hashes"))
    # The last two bytes of words' hashes give the buckets of words and pairs.
    short = words.select("doc_id", F.transform("hashes", lambda h: F.shiftright(F.shiftleft(h, 48), 48).cast("short")).alias("hashes"))
    # Rows without an id match none, and don't meet in one task.
    apart = F.when(F.col("doc_id").isNull(), F.xxhash64("hashes")).otherwise(0)
    ids = trusted.where("doc_id is not null").select("doc_id").distinct().select(
        "doc_id", F.lit(0).cast("long").alias("apart"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    written = materialize(short.withColumn("apart", apart).join(ids.hint("shuffle_hash"), ["doc_id", "apart"], "left").select("fold", "hashes"), "quality-words")
    hashed = written.select("fold", F.transform("hashes", lambda h: h.cast("long")).alias("hashes"))
    found_in = F.concat(
        F.transform("hashes", lambda h: bucket(h, buckets)),
        F.filter(per_word(F.col("hashes"), lambda word, pair: bucket(pair, buckets)), lambda b: b.isNotNull()),
    )
    corpus, folds = [0] * buckets, [[0] * buckets for _ in range(FOLDS)]
    counts = hashed.select("fold", F.explode(found_in).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)), *[F.count_if(F.col("fold") == i) for i in range(FOLDS)])
    for b, n, *in_folds in counts.collect():  # one row for each bucket
        corpus[b] = n
        for one, n_trusted in zip(folds, in_folds):
            one[b] = n_trusted
    every = [sum(n) for n in zip(*folds)]
    if not any(every):
        return None
    others = [log_ratios(corpus, [n - own for n, own in zip(every, one)]) for one in folds]
    judges = hashed.where(F.col("fold").isNotNull() & (F.size("hashes") >= LEAST_WORDS))
    mean, spread = judges.select(mean_ratio(F.col("hashes"), others, F.col("fold")).alias("score")).agg(F.avg("score"), F.stddev_pop("score")).first()
    return QualityModel(log_ratios(corpus, every), (mean or 0.0) - SPREADS * (spread or 0.0))


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The measures and the verdict of every row of ``docs``, from its whole text.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short, or too much of it repeated), score (mean log-likelihood ratio) and kept.
    Without a model the plain rules decide alone.  A null text has no words and fails.  Repeated rows
    are judged each; other columns are ignored.
    """
    text, words, hashes = F.col("text"), F.col("words"), F.col("hashes")
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", split_words(text)).withColumn(
        "hashes", hashes_of(words)
    ).withColumn("marks", window_marks(hashes))
    measured = split.select(
        "doc_id", F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"), repeated_words(hashes, F.col("marks")).cast("long").alias("n_repeat_words"),
        (model.score(hashes) if model else F.lit(0.0)).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= (model.threshold if model else 0.0)))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdicts of all documents; those labelled as good are trusted."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return judge_quality(docs, fit_quality(docs, labels.where("quality = 1"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
