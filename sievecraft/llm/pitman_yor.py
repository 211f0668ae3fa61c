"""Score texts with a hierarchical Pitman-Yor language model.

A word's probability depends on the word before it.  Counts sit in Chinese restaurants: every
word is a context with a restaurant of its own, customers are the tokens after it, and dishes are
the words they are.  A dish's customers share tables, and each table sends one customer to the
parent restaurant that all contexts share, so rare contexts lean on it.  The number of tables is
unknown and sampled by Gibbs sweeps: each sweep seats every dish's customers anew, given the other
dishes' tables and the parent's predictions.  Tables and the parent's predictions are averaged over
the sweeps after the first.

All pairs of words in training are counted and kept as a table.  A pair's probability is that of
falling back to the parent, times a gain if the pair was seen.  The first part is a product of a
factor for each of the two words.  Factors of frequent words and gains of frequent pairs reach all
workers, in tables of bounded size; all others meet their texts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sievecraft.llm.rows import fold, words_of
from sievecraft.sources.tables import materialize, read_table

END = b""  # ends every text; no word is empty
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FREQUENT_WORDS, FREQUENT_PAIRS = 100_000, 1_000_000
HASHED = -(1 << 63)  # the sign marks numbers that are hashes
BLOCK = 1_000_000  # tokens handed over at a time
STRENGTH = 1.0
SWEEPS = 3


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sampled table counts for dishes with so many customers, seated one after another.

    ``new`` is the weight of opening a table.  From the eighth customer on they come in growing
    groups, whose members decide on the same odds; so a dish with millions takes few steps.
    """
    tables = (customers > 0).astype(np.int64)
    left = np.nonzero(customers > 1)[0]
    seated = np.ones(len(customers), np.int64)
    while len(left):
        come = np.minimum(customers[left] - seated[left], np.maximum(1, seated[left] // 8))
        odds = new[left] / (seated[left] - discount * tables[left] + new[left])
        tables[left] += rng.binomial(come, odds)
        seated[left] += come
        left = left[seated[left] < customers[left]]
    return tables


def discount_of(once: int, twice: int) -> float:
    """The usual estimate of the discount from how many counts are one and two."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.95))


class Numbers(dict):
    """Numbers of the words met so far, up to a fixed count: places of frequent words, hashes of others."""

    MOST = 300_000

    def __init__(self, frequent: list[str]):
        self.places = {w.encode(): i for i, w in enumerate(frequent)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        number = self.places.get(word)
        if number is None:
            number = (xxhash.xxh64_intdigest(word, 42) | -HASHED) + 2 * HASHED
        self[word] = number
        return number

    def pairs_of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number and that of the token before it; the first follows an end."""
        tokens = tokens_of(text)
        at = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return np.concatenate((at[-1:], at[:-1])), at


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").translate(LOWER).split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """Each word of ``docs`` (text, training) with its count ``n`` in training texts, zero included."""
    word = F.explode(F.array_append(words_of(F.col("text")), F.lit("")))
    return docs.select(word.alias("word"), F.col("training").cast("long").alias("one")).groupBy("word").agg(F.sum("one").alias("n"))


def count_pairs(docs: DataFrame, frequent: list[str]) -> DataFrame:
    """How often each word follows each other one in ``docs`` (text): before, word (numbers), n."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def summed(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        before, word = map(np.concatenate, zip(*pairs))
        order = np.lexsort((word, before))
        before, word = before[order], word[order]
        starts = np.nonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (word[1:] != word[:-1]))))[0]
        return pd.DataFrame({"before": before[starts], "word": word[starts], "n": np.diff(starts, append=len(word))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, pairs, size = Numbers(shared.value), [], 0
        for batch in batches:
            for text in batch["text"]:
                pairs.append(numbers.pairs_of(text))
                size += len(pairs[-1][0])
                if size >= BLOCK:
                    yield summed(pairs)
                    pairs, size = [], 0
        if pairs:
            yield summed(pairs)

    return docs.select("text").mapInPandas(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def seat_parent(words: DataFrame, seated: DataFrame, kinds: int, sweep: int) -> DataFrame:
    """``words`` with their ``tables`` as contexts and ``p``, their probability in the parent restaurant.

    ``seated`` (before, word, t) has the tables of pairs seen more than once; ``words`` (number,
    followers, leaders) counts the other pairs, which have one table each.
    """
    own = seated.groupBy(F.col("before").alias("number")).agg(F.sum("t").alias("own"))
    sent = seated.groupBy(F.col("word").alias("number")).agg(F.sum("t").alias("sent"))
    guests = materialize(words.join(own, "number", "left").join(sent, "number", "left").select(
        *words.columns, (F.col("followers") + F.coalesce("own", F.lit(0))).alias("tables"),
        (F.col("leaders") + F.coalesce("sent", F.lit(0))).alias("guests"),
    ), "lm-guests")
    total, opened, once, twice = guests.agg(
        F.coalesce(F.sum("guests"), F.lit(0)), F.count_if(F.col("guests") > 0), F.count_if(F.col("guests") == 1), F.count_if(F.col("guests") == 2)
    ).first()
    discount = discount_of(once, twice)
    new = (STRENGTH + discount * opened) / (kinds + 1)

    @pandas_udf("long")
    def tables_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rng = np.random.default_rng([sweep, TaskContext.get().partitionId()])
        for n in batches:
            yield pd.Series(seat(n.to_numpy(), np.full(len(n), new), discount, rng))

    guests = materialize(guests.withColumn("t", tables_of("guests")), "lm-parent")
    opened = guests.agg(F.sum("t")).first()[0] or 0
    p = (F.col("guests") - discount * F.col("t") + (STRENGTH + discount * opened) / (kinds + 1)) / (total + STRENGTH)
    return guests.withColumn("p", p).drop("guests", "t")


def seat_contexts(words: DataFrame, pairs: DataFrame, kinds: int) -> tuple[DataFrame, DataFrame]:
    """Facts of words and pairs, averaged over the sweeps.

    ``words`` (number, n, base) and ``pairs`` (before, word, n) are written tables.  Returns words
    with ``own``, the log10 of their factors as a context and as the word that follows, and pairs
    with ``gain``, the log10 of what having been seen adds.
    """
    once, twice = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = discount_of(once, twice)
    # A single customer has a table of its own in every sweep.
    single, several = pairs.where("n = 1"), pairs.where("n > 1")
    followers = single.groupBy(F.col("before").alias("number")).agg(F.count(F.lit(1)).alias("followers"))
    leaders = single.groupBy(F.col("word").alias("number")).agg(F.count(F.lit(1)).alias("leaders"))
    words = materialize(words.join(followers, "number", "left").join(leaders, "number", "left").fillna(0, ["followers", "leaders"]), "lm-words")
    seated = several.withColumns({"t": F.lit(1).cast("long"), "sum": F.lit(0).cast("long")})
    facts = seat_parent(words, seated, kinds, 0).withColumns({"sum_p": F.lit(0.0), "sum_tables": F.lit(0).cast("long")})
    for sweep in range(SWEEPS):

        @pandas_udf("long")
        def tables_of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            rng = np.random.default_rng([sweep, TaskContext.get().partitionId()])
            for n, tables, p in batches:
                yield pd.Series(seat(n.to_numpy(), ((STRENGTH + discount * tables) * p).to_numpy(), discount, rng))

        kept = int(sweep > 0)
        seated = materialize(
            seated.drop("t").join(facts.select(F.col("number").alias("word"), "p"), "word").join(
                facts.select(F.col("number").alias("before"), "tables"), "before"
            ).withColumn("t", tables_of("n", "tables", "p")).select("before", "word", "n", "t", (F.col("sum") + kept * F.col("t")).alias("sum")),
            "lm-seated",
        )
        facts = seat_parent(facts.drop("tables", "p"), seated, kinds, sweep + 1).withColumns({
            "sum_p": F.col("sum_p") + kept * F.col("p"), "sum_tables": F.col("sum_tables") + kept * F.col("tables"),
        })
    weight = STRENGTH + discount * F.col("sum_tables") / (SWEEPS - 1)
    facts = materialize(facts.withColumns({"weight": weight, "p": F.col("sum_p") / (SWEEPS - 1)}).select(
        "number", "n", "base", "weight", "p", F.log10(F.col("weight") * F.col("p") / (F.col("n") + STRENGTH)).alias("own")
    ), "lm-facts")
    tables = single.withColumn("t", F.lit(1.0)).unionByName(seated.select("before", "word", "n", (F.col("sum") / (SWEEPS - 1)).alias("t")))
    gains = tables.join(facts.select(F.col("number").alias("word"), "p"), "word").join(
        facts.select(F.col("number").alias("before"), "weight"), "before"
    ).select("before", "word", "n", F.log10(1 + (F.col("n") - discount * F.col("t")) / (F.col("weight") * F.col("p"))).cast("float").alias("gain"))
    return facts.drop("weight", "p"), materialize(gains, "lm-gains")


def frequent_gains(gains: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and gains of the most frequent pairs of frequent words; a last key matches none."""
    both = gains.where("before >= 0 and word >= 0")
    level = F.floor(8 * F.log2("n")).cast("int")
    least, size = 1 << 20, 0
    for r in sorted(both.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred levels
        size += r["count"]
        if size > FREQUENT_PAIRS:
            break
        least = r["level"]
    found = both.where(level >= least).select((F.col("before") * FREQUENT_WORDS + F.col("word")).alias("key"), "gain").toPandas().sort_values("key")
    return np.append(found["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(found["gain"].to_numpy(np.float32), np.float32(0))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text, training), learned from those in training.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (words
    alone with one added to each count) and score (the model's).  Texts end in a token of their
    own, so a null or empty text has one token.  Without training texts every word is equally
    unlikely.  Repeated rows are learned from and scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    words = materialize(count_words(docs), "lm-counts")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    base = F.log10((F.col("n") + 1) / F.lit(float(total + kinds + 1)))
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word").toPandas()["word"].tolist()
    places = spark.createDataFrame(pd.DataFrame({"word": frequent, "place": range(len(frequent))}), "word string, place long")
    numbered = words.join(F.broadcast(places), "word", "left").select(
        F.coalesce("place", F.xxhash64("word").bitwiseOR(F.lit(HASHED))).alias("number"), "n", base.alias("base")
    )
    pairs = materialize(count_pairs(docs.where("training"), frequent), "lm-pairs")
    facts, gains = seat_contexts(materialize(numbered, "lm-numbers"), pairs, kinds)
    known = facts.where("number >= 0").toPandas().sort_values("number")[["n", "base", "own"]].to_numpy(float)
    shared = spark.sparkContext.broadcast((frequent, known, *frequent_gains(gains)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, facts, keys, gains = shared.value
        numbers, row = Numbers(frequent), TaskContext.get().partitionId() << 40
        seen, base, own = facts[:, 0] > 0, facts[:, 1], facts[:, 2]
        out, open_pairs, size = [], [], 0

        def handed_over() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame(out, columns=["row", "doc_id", "tokens", "known", "base", "score"]).assign(before=None, word=None)[list(SCORED)].astype(
                {"doc_id": "Int64", "before": "Int64", "word": "Int64"})
            rows, before, word = map(np.concatenate, zip(*open_pairs))
            yield pd.DataFrame({"row": rows, "before": before, "word": word}).assign(doc_id=None, tokens=0, known=0, base=0.0, score=0.0)[list(SCORED)].astype(
                {"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                row += 1
                before, word = numbers.pairs_of(text)
                key = np.where((before >= 0) & (word >= 0), before * FREQUENT_WORDS + word, -1)
                place = np.searchsorted(keys, key)
                found = keys[place] == key
                i = word[word >= 0]
                gain = gains[place[found]].sum(dtype=np.float64)
                out.append((row, doc_id, len(word), int(seen[i].sum()), base[i].sum(), own[i].sum() + gain))
                open_pairs.append((np.full(len(word) - found.sum(), row), before[~found], word[~found]))
                size += len(word)
                if size >= BLOCK:
                    yield from handed_over()
                    out, open_pairs, size = [], [], 0
        if out:
            yield from handed_over()

    parts = materialize(docs.select("doc_id", "text").mapInPandas(score, ", ".join(f"{c} {t}" for c, t in SCORED.items())), "lm-parts")
    unmet = parts.where("word is not null").select("row", "before", "word")
    rare = unmet.where("word < 0").join(facts.withColumnRenamed("number", "word"), "word").select(
        "row", (F.col("n") > 0).cast("long").alias("known"), "base", F.col("own").alias("score")
    )
    pairs = unmet.join(gains.drop("n"), ["before", "word"]).select(
        "row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), F.col("gain").cast("double").alias("score")
    )
    more = rare.unionByName(pairs).groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")])
    return parts.where("word is null").join(more, "row", "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


SCORED = {"row": "long", "doc_id": "long", "before": "long", "word": "long", "tokens": "long", "known": "long", "base": "double", "score": "double"}


def perplexity(scored: DataFrame) -> DataFrame:
    """Perplexity per token of ``scored`` (n_tokens, score), over all its rows."""
    return scored.agg(F.pow(F.lit(10.0), -F.sum("score") / F.sum("n_tokens")).alias("perplexity"))


def text_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document; doc_id fold 2 of 7 is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs.select("doc_id", "text", (~held_out).alias("training"))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
