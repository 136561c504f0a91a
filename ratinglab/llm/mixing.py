"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each worth the same number of words.  Slot i
has the i-th point of a golden-ratio sequence on [0, 1), and the sources'
cumulative shares turn that point into a source, so every stretch of the mix
keeps the shares closely.  The n-th slot of a source takes the n-th block of
the source's shuffled word stream, which starts over when it is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratinglab.llm.tables import saved

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLOTS_PER_SOURCE = 5000
MAX_BLOCK_WORDS = 4096
# A golden-ratio lattice: i * STEP mod POINTS, with STEP / POINTS near 0.618.
POINTS = 2147483647
STEP = 1327217885
CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source; ``sizes`` has (source_key, source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the total by weight.  None is asked for more than ``max_repeats``
    times its size; what it can't give is shared out again.  So a target is
    min(max_repeats * size, level * weight), with the one level that spends
    the total: sources that reach their limit first are those with the least
    limit per weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    table = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.withColumn("weight", F.element_at(
            table, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
         .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
         .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    s = (s.withColumn("total", F.sum("source_size").over(everything).cast("double"))
         .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                     / (F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
         # the first source, in this order, that its level doesn't fill sets the level
         .withColumn("level", F.coalesce(F.min(F.when(F.col("level") < F.col("full_at"),
                                                      F.struct("full_at", "source_key", "level")))
                                         .over(everything)["level"], F.lit(float("inf")))))
    return s.select("source_key", "source", "source_size", "total",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The mix in order: slot, source_key, turn (the slot's rank in its source), block_words."""
    one = targets.agg(F.max("total").cast("long").alias("total"), F.count("*").alias("sources")).first()
    total, sources = one["total"] or 0, one["sources"]
    block = max(1, min(MAX_BLOCK_WORDS, total // (SLOTS_PER_SOURCE * max(1, sources))))
    up_to = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    shares = (targets.where("target > 0").withColumn("high", F.sum("target").over(up_to) / F.col("total"))
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_key")), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("high").over(Window.orderBy("source_key")).isNull(), 2.0)
                          .otherwise(F.col("high")))
              .select("source_key", "low", "high", F.explode(F.sequence(
                  F.floor(F.col("low") * CELLS), F.floor(F.least("high", F.lit(0.9999999999)) * CELLS)))
                  .alias("cell")))
    spark = targets.sparkSession
    slots = (spark.range(-(-total // block)).withColumnRenamed("id", "slot")
             .withColumn("point", F.pmod(F.pmod("slot", F.lit(POINTS)) * F.lit(STEP), F.lit(POINTS))
                         / F.lit(float(POINTS)))
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    chosen = (slots.join(shares, "cell").where("point >= low and point < high")
              .select("slot", "source_key", F.floor(F.col("slot") / 65536).alias("stretch")))
    # Rank within the source by stretches of slots, as one source may hold most of them.
    counts = chosen.groupBy("source_key", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_key", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("source_key", "stretch").orderBy("slot"))
    return (chosen.withColumn("turn", rank - 1).join(counts, ["source_key", "stretch"])
            .select("slot", "source_key", (F.col("turn") + F.col("_n")).alias("turn"),
                    F.lit(block).cast("long").alias("block_words")))


def source_stream(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's shuffled word stream: every document with ``before``, the words before it.

    Also adds the source's size and target, and numbers the rows of each hash
    range, so that (source_key, part, row) names a row even where ids repeat.
    A source may hold most of the table, so no window or join is dealt by it.
    """
    keyed = keyed.withColumn("part", F.shiftright("_order", 54))
    parts = keyed.groupBy("source_key", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.join(targets.drop("source"), "source_key").select(
        "source_key", "part", "source_size", "target",
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("source_key", "part").orderBy("_order", "doc_id", "size")
    return (keyed.withColumn("row", F.row_number().over(inside))
            .withColumn("_inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(parts, ["source_key", "part"])
            .withColumn("before", F.col("_earlier") + F.col("_inside") - F.col("size"))
            .drop("_order", "_earlier", "_inside"))


def fill_slots(stream: DataFrame, slots: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: which words of which document stand in each slot.

    The n-th slot of a source takes the n-th block of its stream, which
    starts over at its end, ``max_repeats`` times at most.  Returns the rows
    of ``stream`` with ``slot``, ``from_word`` (from 0) and ``words``, one for
    each slot that a document reaches; documents that reach none come once,
    with a null slot and no words.
    """
    block = slots.agg(F.max("block_words")).first()[0] or 1
    start = F.col("_round") * F.col("source_size") + F.col("before")
    # The schedule may give a source a few slots more than its target.
    rounds = F.least(F.lit(max_repeats), F.ceil((F.col("target") + 20 * block) / F.col("source_size")))
    reached = (stream.withColumn("_round", F.explode(F.when(F.col("size") > 0, F.sequence(F.lit(0), rounds - 1))
                                                     .otherwise(F.array(F.lit(0).cast("long")))))
               .withColumn("_start", start)
               .withColumn("turn", F.explode(F.when(F.col("size") > 0, F.sequence(
                   F.floor(F.col("_start") / block), F.floor((F.col("_start") + F.col("size") - 1) / block)))
                   .otherwise(F.array(F.lit(-1).cast("long"))))))
    first = F.greatest(F.col("_start"), F.col("turn") * block)
    last = F.least(F.col("_start") + F.col("size"), (F.col("turn") + 1) * block)
    return (reached.join(slots.select("source_key", "turn", "slot"), ["source_key", "turn"], "left")
            .withColumn("from_word", F.when(F.col("slot").isNotNull(), first - F.col("_start")))
            .withColumn("words", F.when(F.col("slot").isNotNull(), last - first).otherwise(0))
            .drop("_round", "_start", "turn"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns doc_id, source, size, source_size, target and taken.  Documents
    without words, and all documents of an empty table, take nothing.  A null
    source is a source of its own.  Repeated rows count each by itself.
    Reruns give the same rows.
    """
    keyed = saved(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_order")), "mix-sizes")
    sizes = keyed.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, max_repeats), "mix-targets")
    mix = fill_slots(source_stream(keyed, targets), slot_schedule(targets), max_repeats)
    return (mix.groupBy("source_key", "part", "row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").cast("long").alias("taken"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
