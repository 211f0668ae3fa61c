"""Mix sources to target weights by entropy balancing.

Every document may enter the mix zero to three times.  Without constraints its number of
copies follows a binomial distribution with mean one.  Among all distributions whose expected
words meet each source's target, the one closest in relative entropy tilts that prior
exponentially by the document's size: the rate of a document of size s is

    r(s) = 3 q e^(lambda s) / (1 - q + q e^(lambda s)),   q = 1/3,

with one multiplier lambda per source.  The multipliers solve a convex dual problem, whose
gradient is the source's expected words minus its target.  Newton steps for all sources are
taken together, each one a Spark aggregation over the counts of documents by source and size.

Rates become whole copies by systematic rounding along the documents of a source in order of
size: the copies of any leading part differ from its summed rates by less than one, so the
words taken differ from the target by less than about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievecraft.llm.rows import WORD, keyed
from sievecraft.sources.tables import materialize, read_table

MOST_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
# Documents of one source and size are ranked in so many parts, so no task ranks all of them.
RANK_PARTS = 64
# Beyond any multiplier that sizes can ask for.
FAR = 1e9


def source_key(source: Column) -> Column:
    """A key that is never null and sorts sources by code point, a null source last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (key, source_size) with the words ``target`` that each source is to give.

    Sources in order of their key take ``weights`` in turn and share the total of all sizes by
    them.  A target stops at three times its source's size, and the excess goes to the others by
    weight until none is above.  The sources that stop are those with the least size for their
    weight, so sorting by that ratio finds the level at which the rest share.
    """
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "cap", (MOST_COPIES * F.col("source_size")).cast("double")
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    # The share of one unit of weight if every source with a lower ratio has stopped.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighed.withColumn("level", level)
    # The level of the first source that it does not bring above its cap holds for all after it.
    fits = F.when(F.col("weight") * F.col("level") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    return levels.withColumn("common", F.min(fits).over(everything)["level"]).withColumn(
        "target", F.least("cap", F.coalesce(F.col("weight") * F.col("common"), F.col("cap")))
    ).drop("weight", "cap", "level", "common")


def tilted_rate(multiplier: Column, size: Column) -> Column:
    """Expected copies of a document; sizes are in units of their source's mean size."""
    q = 1.0 / MOST_COPIES
    return MOST_COPIES * q / (q + (1 - q) * F.exp(-F.greatest(F.lit(-600.0), F.least(F.lit(600.0), multiplier * size))))


def balance(counts: DataFrame, targets: DataFrame, tolerance: float = 1e-4, most_steps: int = 60) -> DataFrame:
    """``targets`` (key, docs, source_size, target) with the ``multiplier`` of each source.

    ``counts`` (key, size, n) says how many documents of each size a source has.  Newton's method
    on the dual, kept inside a bracket around the root: a step that would leave it is replaced by
    one towards its middle.  A source is done when its expected words are within ``tolerance`` of
    its target.  Sources that reach three times their size (``whole``) take every copy.
    """
    state = materialize(targets.withColumns({
        "whole": F.col("target") >= MOST_COPIES * F.col("source_size"), "multiplier": F.lit(0.0),
        "low": F.lit(-FAR), "high": F.lit(FAR), "done": F.col("target") >= MOST_COPIES * F.col("source_size"),
    }), "mixing")
    for _ in range(most_steps):
        share = F.col("size") * F.col("docs") / F.col("source_size")
        rate = tilted_rate(F.col("multiplier"), share)
        sums = counts.join(state.where("not done"), "key").groupBy("key").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * share * rate * (1 - rate / MOST_COPIES)).alias("slope"),
        )
        below = F.col("words") < F.col("target")
        bracketed = state.join(sums, "key", "left").withColumns({
            "done": F.col("done") | (F.abs(F.col("words") - F.col("target")) <= tolerance * F.col("target")),
            "low": F.when(below, F.col("multiplier")).otherwise(F.col("low")),
            "high": F.when(below, F.col("high")).otherwise(F.col("multiplier")),
            "newton": F.col("multiplier") - F.try_divide(F.col("words") - F.col("target"), F.col("slope")),
        })
        # With one end still far out, double the distance from zero instead of halving the bracket.
        middle = F.when(F.col("low") == -FAR, F.least(F.col("high") * 2, F.lit(0.0)) - 1).when(
            F.col("high") == FAR, F.greatest(F.col("low") * 2, F.lit(0.0)) + 1
        ).otherwise((F.col("low") + F.col("high")) / 2)
        step = F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton")).otherwise(middle)
        state = materialize(bracketed.withColumn(
            "multiplier", F.when(F.col("done"), F.col("multiplier")).otherwise(step)
        ).drop("words", "slope", "newton"), "mixing")
        if state.where("not done").isEmpty():
            break
    return state.drop("low", "high", "done")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each row of ``docs`` enters a mix whose sources have the target sizes.

    Returns doc_id, source, size (words), source_size, target (of its source), copies (0 to 3),
    taken (size times copies).  Null and empty texts have size 0 and are taken once.  A null
    source is a source of its own.  The order within a size is a hash of the doc_id, or of the text
    without one, so reruns agree; repeated rows are documents of their own.  Columns named in
    ``carried`` are returned too, others are ignored.
    """
    mark = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = materialize(docs.select(
        "doc_id", *carried, "source", source_key(F.col("source")).alias("key"), mark.alias("mark"),
        F.pmod(mark, F.lit(RANK_PARTS)).cast("int").alias("part"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    ), "mixing-sizes")
    cells = materialize(sized.groupBy("key", "size", "part").agg(F.count(F.lit(1)).alias("n")), "mixing-cells")
    counts = materialize(cells.groupBy("key", "size").agg(F.sum("n").alias("n")), "mixing-counts")
    sources = counts.groupBy("key").agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("size")).alias("source_size"))
    solved = balance(counts, source_targets(sources, weights))
    rate = F.when(F.col("size") == 0, F.lit(1.0)).when(F.col("whole"), F.lit(float(MOST_COPIES))).otherwise(
        tilted_rate(F.col("multiplier"), F.col("size") * F.col("docs") / F.col("source_size"))
    )
    # The summed rates of a source's documents up to each cell: those of smaller sizes, from one row
    # per size, then those of the parts before it.
    smaller = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_size = counts.join(solved, "key").withColumn("rate", rate).withColumn(
        "smaller", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0.0))
    ).drop("n")
    rated = materialize(cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(by_size, ["key", "size"]).select(
        "key", "size", "part", "source_size", "target", "rate", (F.col("smaller") + F.col("earlier") * F.col("rate")).alias("start")
    ), "mixing-rates")
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("mark", "doc_id"))

    def copies_up_to(place: Column) -> Column:
        # A millionth more than a half absorbs the rounding of sums of whole rates.
        return F.floor(F.col("start") + place * F.col("rate") + 0.500001)

    return sized.withColumn("rank", rank).join(rated, ["key", "size", "part"]).select(
        "doc_id", *carried, "source", "size", "source_size", "target",
        F.least(F.lit(MOST_COPIES), copies_up_to(F.col("rank")) - copies_up_to(F.col("rank") - 1)).cast("int").alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def repeat_to_targets(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it (not at all for none), columns unchanged.

    Every row has copies of its own, also without a doc_id or with a repeated one.
    """
    rows = keyed(docs, "mixing-rows")
    numbered = rows.select(F.col("key").alias("number"), "row.doc_id", "row.source", "row.text")
    copies = mix(numbered, weights, ("number",)).where("copies > 0").select(F.col("number").alias("key"), "copies")
    return rows.join(copies, "key").select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words every document gives to a mix of all sources at weights 5, 2, 1 in turn."""
    return mix(read_table(spark, base_dir, "documents"))
