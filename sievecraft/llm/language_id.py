"""Language identification by words first, with back-off to shorter and shorter character n-grams.

A word seen in training adds its log frequency in each language.  An unseen word is scored by
its longest character n-grams that were seen: the mean of their log frequencies, from four
characters down to one.  The language with the highest sum wins.

The model is fitted on a sample of labelled documents of bounded size (``sample_docs``), shared
evenly among the languages.  Words that a language has once only, mostly names and numbers of things,
count through their n-grams.  Everything else covers all rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sievecraft.llm.rows import fold, kept_in_worker, packed
from sievecraft.sources.tables import materialize, read_table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
UNKNOWN = "und"
# A document counts for more than one in the sample from this many characters on.
USUAL_CHARS = 10_000


def sample_languages(labelled: DataFrame, sample_docs: int) -> DataFrame:
    """lang and text of about ``sample_docs`` rows, the same number of each language where it has them.

    Rows are chosen by a hash of their doc_id, those without one by their place in the table.
    """
    sizes = labelled.groupBy("lang").agg(F.greatest(F.count(F.lit(1)), F.sum(F.length("text")) / USUAL_CHARS).alias("size"))
    sizes = materialize(sizes, "language-sizes")
    rates = sizes.withColumn("rate", sample_docs / max(1, sizes.count()) / F.col("size"))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id())), F.lit(1_000_000_000)) / 1e9
    drawn = labelled.select("lang", "text", draw.alias("draw"))
    return drawn.join(F.broadcast(rates), "lang").where("draw < rate").select("lang", "text")  # rates: a row for each language


def fit_languages(labelled: DataFrame, sample_docs: int = 20_000) -> dict:
    """Log frequencies of words and character n-grams per language, from (doc_id, text, lang).

    Rows with a null text or lang are left out.  Only frequencies above zero are stored, so a model
    of many languages is no larger than its sample.
    """
    sample = sample_languages(labelled.where("text is not null and lang is not null"), sample_docs)
    words = sample.select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term")
    ).groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    grams = words.select(
        "lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda k: F.when(
            F.length("term") >= k,
            F.transform(F.sequence(F.lit(1), F.length("term") - k + 1), lambda i: F.substring("term", i, k)),
        ).otherwise(F.array().cast("array<string>"))))).alias("term"),
    ).groupBy("lang", "term").agg(F.sum("n").alias("n")).withColumn("kind", F.length("term"))
    # As Arrow columns, hundreds of thousands of terms take a few MB.
    found = words.where("n > 1").withColumn("kind", F.lit(0)).unionByName(grams).toArrow().sort_by([(c, "ascending") for c in ("kind", "term", "lang")])
    langs = sorted(found["lang"].unique().to_pylist())
    lang = pc.index_in(found["lang"], pa.array(langs, pa.string())).to_numpy().astype(np.int32)
    kind, n = found["kind"].to_numpy(), found["n"].to_numpy().astype(float)
    names: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    starts, last = [], None
    for i, term in enumerate(zip(kind.tolist(), found["term"].to_pylist())):
        if term != last:
            names[term[0]][term[1]] = len(starts)
            starts.append(i)
            last = term
    # A term adds ``more`` to what a language gives to terms it never had.
    floor = [np.log(0.5 / (np.bincount(lang[kind == k], n[kind == k], len(langs)) + 0.5 * (len(names[k]) + 1))) for k in range(LONGEST + 1)]
    return {"langs": langs, "names": names, "floor": floor, "starts": np.array([*starts, len(n)]), "lang": lang, "more": np.log(2 * n + 1).astype(np.float32)}


class Scores(dict):
    """The row in ``rows`` with each term's score in every language.

    A term is scored by ``score`` when first met and kept until a fixed amount of memory is full.
    """

    BYTES, MOST = 64 << 20, 200_000

    def __init__(self, langs: int, score: Callable[[str], np.ndarray]):
        super().__init__()
        self.score, self.rows = score, np.zeros((max(8, min(self.MOST, self.BYTES // (4 * max(1, langs)))), langs), np.float32)
        self.block = len(self.rows) // 8

    def __missing__(self, term: str) -> int:
        row = len(self)
        self.rows[row] = self.score(term)
        self[term] = row
        return row

    def total(self, terms: list[str]) -> np.ndarray:
        """Summed scores of ``terms``, in blocks, so that any number of them fits."""
        out = 0.0
        for i in range(0, len(terms), self.block):
            if len(self) + self.block > len(self.rows):
                self.clear()
            out = out + self.rows[list(map(self.__getitem__, terms[i : i + self.block]))].sum(0, dtype=float)
        return out


def word_scores(model: dict) -> Scores:
    """Scores of words; one that was not in the sample gets the mean of its longest n-grams that were."""
    names, starts, size = model["names"], model["starts"], len(model["langs"])

    def of_term(kind: int, term: str) -> np.ndarray:
        row = names[kind][term]
        here, out = slice(starts[row], starts[row + 1]), model["floor"][kind].copy()
        out[model["lang"][here]] += model["more"][here]
        return out

    grams = Scores(size, lambda gram: of_term(len(gram), gram))

    def of_word(word: str) -> np.ndarray:
        if word in names[0]:
            return of_term(0, word)
        for k in range(min(LONGEST, len(word)), 0, -1):
            seen = [g for i in range(len(word) - k + 1) if (g := word[i : i + k]) in names[k]]
            if seen:
                return grams.total(seen) / len(seen)
        return np.zeros(size)

    return Scores(size, of_word)


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs``, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    has learned no language.  Ties go to the first language by name.  Repeated rows are answered
    each; other columns are ignored.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), f"languages-{uuid.uuid4().hex}"

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs, scores = shared.value["langs"], kept_in_worker(name, lambda: word_scores(shared.value))
        for texts in batches:
            out = []
            for text in texts:
                words = LETTERS.findall((text.as_py() or "").lower())
                # Numbers such as "²" are word characters, but no letters.
                if not langs or not any(c.isalpha() for w in words for c in w):
                    out.append((UNKNOWN, 0.0))
                    continue
                total = scores.total(words)
                best = int(total.argmax())
                out.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.float64())], ["lang_pred", "score"]
            )

    # Marked so that a filter on the prediction does not make Spark predict twice.
    return docs.select("doc_id", predict.asNondeterministic()("text").alias("p")).select("doc_id", "p.*")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no language (null, or without any letter); a missing lang becomes the predicted one.

    The model learns from the labelled rows of ``docs``.  Without any, no language can be told, and
    every text with a letter stays as it is.
    """
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    rows = packed(docs)
    if not model["langs"]:
        return rows.where(F.col("row.text").rlike(r"\p{L}")).select("row.*")
    judged = identify(rows.select(F.col("row").alias("doc_id"), F.col("row.text").alias("text")), model)
    told = judged.where(F.col("lang_pred") != UNKNOWN)
    return told.select(F.col("doc_id").withField("lang", F.coalesce("doc_id.lang", "lang_pred")).alias("row")).select("row.*")


def language_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them (doc_id fold 1 of 3 is held out)."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
