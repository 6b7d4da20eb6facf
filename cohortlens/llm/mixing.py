"""Mixing sources to target weights, with whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sizing import broadcast_if_small

#: A word: a run of characters other than space and the controls \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are tallied in so many steps; only the step in which a source's sample ends is sorted.
STEPS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def on_source(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join a small table of sources; a null source is a source like any other."""
    named = broadcast_if_small(right.withColumnRenamed("source", "of"))
    return left.join(named, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def source_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words to take of each.

    The targets are ``share`` times all sizes, dealt by weight. None exceeds ``most`` times its source's size: the
    excess goes to the others by weight, until none is above. Without a weight above 0 a source's target is 0.
    """
    cap = most * F.col("source_size")
    # Raised evenly, the words for each unit of weight take the sources to their caps in this order. While those
    # before a source stay at their caps, the others share the rest; the final level is the highest found so.
    order = Window.orderBy(cap / F.col("weight"), "source")
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    levels = sources.where("weight > 0").select(((share * total - full) / sharing).alias("level"))
    level = levels.agg(F.max("level")).first()[0] or 0.0
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap.cast("double"), F.col("weight") * level)).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2,
                preference: str = "1", seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs`` (doc_id, source, size, ...).

    ``weights`` (source, weight) deal ``share`` times all words to the sources, see ``source_targets``. copies says how
    often the mix repeats a document, at most ``most`` times, and taken is copies times size. Every document of
    a source gets as many certain copies as its target holds whole ones. What is left of the target is a sample
    without replacement, by Pareto order sampling: documents are ranked by random odds over inclusion odds, and the
    first ones are taken as long as they fit. One more document follows if that brings the source nearer to its target.
    Inclusion odds are those of the source's open share, times the SQL expression ``preference``, a positive number.

    The random odds depend on doc_id, size and ``seed`` alone, so reruns agree, and repeated rows are taken alike. A
    null size counts as 0, and a null source is a source of its own. Sources that ``weights`` lacks aren't taken. Extra columns are
    ignored.
    """
    rows = docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0))).select(
        "doc_id", "source", "size", F.expr(preference).cast("double").alias("preference"))
    rows = materialize(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(materialize(on_source(sizes, weights.select("source", F.col("weight").cast("double")))), share, most)
    certain = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = materialize(sources.withColumn("certain", certain)
                          .withColumn("open", F.col("target") - F.col("certain") * F.col("source_size")))

    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    odds = F.col("open") / (F.col("source_size") - F.col("open")) * F.col("preference")
    rank = chance / (1 - chance) / odds
    # Ranks run from 0 without an end. Half of the steps lie below 1, near which the sample ends.
    step = F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS)

    def ranked(table: DataFrame) -> DataFrame:
        return on_source(rows.where("size > 0"), table.where("open > 0"), "inner").withColumn("rank", rank).withColumn("step", step)

    upto = Window.partitionBy("source").orderBy("step")
    ends = (ranked(sources).groupBy("source", "open", "step").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
            .where("upto > open and upto - words <= open").select("source", F.col("step").alias("last"), (F.col("upto") - F.col("words")).alias("before")))
    sources = materialize(on_source(sources, materialize(ends)))
    fitting = (ranked(sources).where("step = last").withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
               .where("before + upto <= open").groupBy("source").agg(F.max("rank").alias("cut"), F.max("upto").alias("filled")))
    sources = materialize(on_source(sources, materialize(fitting)).withColumn(
        "gap", F.col("open") - F.col("before") - F.coalesce("filled", F.lit(0))))
    sampled = F.coalesce((F.col("step") < F.col("last")) | ((F.col("step") == F.col("last")) & (F.col("rank") <= F.col("cut"))), F.lit(False))
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (ranked(sources).where(~sampled & (miss < F.col("gap"))).groupBy("source")
              .agg(F.min(F.struct(miss.alias("miss"), "rank", "doc_id", "size")).alias("filler")))
    sources = materialize(on_source(sources, materialize(filler)))

    out = on_source(rows, sources).withColumn("rank", F.when((F.col("size") > 0) & (F.col("open") > 0), rank)).withColumn("step", step)
    fills = F.coalesce((F.col("doc_id") == F.col("filler.doc_id")) & (F.col("size") == F.col("filler.size")), F.lit(False))
    copies = F.col("certain") + (sampled | fills).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
