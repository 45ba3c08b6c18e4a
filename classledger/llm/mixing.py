"""Mixing sources to target weights by weighted random sampling without replacement.

A source's target is met by complete epochs first. What is left of it is drawn
by exponential keys (Efraimidis and Spirakis): a document's key is
``-ln(u) / quality`` with ``u`` a hash of the document, and documents are taken
in key order until their words fill the rest. The order is never sorted as a
whole: words are summed per source and key range, the ranges give the one range
in which the budget ends, and only the keys and sizes in that range are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classledger.llm.staging import WORD, packed, stage

KEY_RANGES = 4096
LOG_KEYS = (-8.0, 7.0)  # logarithms of the keys that the ranges divide; 1 key in 3,000 or fewer lies below


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Weight between 0.05 and 1: the share of lower-case letters and blanks in the text."""
    kept = F.char_length(F.regexp_replace(text, r"[^\p{Ll}\x20\n]++", ""))
    share = kept / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def key_range(key: Column) -> Column:
    """Range of a key on a logarithmic scale, so that no range holds much of a source, whatever its quality."""
    low, high = LOG_KEYS
    return F.greatest(F.lit(0), F.least(F.floor((F.log(key) - low) / (high - low) * KEY_RANGES), F.lit(KEY_RANGES - 1))).cast("int")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Target of each source: ``share`` of all words, split by weight, at most ``max_epochs`` times the source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order (null last) take the weights in turn, over and over. What a
    capped source cannot use goes to the others by weight. The common level
    ``l`` with ``sum(min(cap, weight * l)) = share * total`` is the largest of the
    levels that result when the first 0, 1, 2, ... sources by cap per weight are
    capped. An empty table gives an empty one.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * F.lit(float(share))
    levels = ranked.withColumn("level", (total - capped_before) / weight_left)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap"), F.col("weight") * F.max("level").over(every)).alias("target"),
    )


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), max_epochs: float = 2.0,
        source: str = "source", text: str = "text", seed: int = 17, keep: Sequence[str] | None = None) -> DataFrame:
    """All documents with the number of words the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``taken`` (words taken, repeats counted: ``taken / size`` copies). ``keep``
    names the columns to return, all by default. A taken document is taken
    whole; the last one is the one that brings the source nearest to its
    target. Runs agree, since keys are hashes of the documents' own columns. A
    null source is a source of its own, null and blank texts have size 0 and
    nothing taken, equal rows may be taken a different number of times, and an
    input column named like an added one is replaced.
    """
    hashable = [docs[c] for c, kind in docs.dtypes if not re.search("map<|variant", kind)]
    chance = (F.pmod(F.xxhash64(F.lit(seed), *hashable), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(
        packed(docs, ("size", "source_size", "target", "taken"), keep), F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"), (-F.log(chance) / text_quality(F.col(text))).alias("key"),
    ).withColumn("range", key_range(F.col("key")))
    # Only these numbers are stored and sorted; the rows are read again at the end.
    numbers = stage(sized.select("source", "range", "key", "size"), "mix")

    ranges = stage(numbers.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = targets.withColumnRenamed("source", "of")

    # The key range of each source in which its budget ends, and the words before it.
    upto = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumn("upto", F.sum("words").over(upto)).withColumn("before", F.col("upto") - F.col("words"))
    ends = (
        sums.join(targets.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
        .filter((F.col("words") > 0) & (F.col("upto") > F.col("rest")))
        .groupBy("source").agg(F.min(F.struct("range", "before")).alias("end"))
    )
    cuts = stage(
        targets.join(ends, F.col("of").eqNullSafe(F.col("source")), "left")
        .select("of", "source_size", "target", "epochs", "rest",
                F.coalesce("end.range", F.lit(KEY_RANGES)).alias("end"), F.coalesce("end.before", F.lit(0)).alias("before")),
        "mix-cuts")

    # The last key taken in that range, and how many of the equal rows that have it.
    in_order = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    taken = numbers.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("end"))).withColumn("middle", middle)
    last = (
        taken.filter("middle <= rest").groupBy("source", "key").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source").agg(F.max(F.struct("key", "n")).alias("last")).select(F.col("source").alias("ends"), "last")
    )
    cuts = stage(cuts.join(last, F.col("of").eqNullSafe(F.col("ends")), "left").drop("ends", "before", "rest"), "mix-last")

    placed = sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    tied = F.coalesce((F.col("range") == F.col("end")) & (F.col("key") == F.col("last.key")), F.lit(False))
    before = (F.col("range") < F.col("end")) | ((F.col("range") == F.col("end")) & F.coalesce(F.col("key") < F.col("last.key"), F.lit(False)))
    clear = placed.filter(~tied).withColumn("extra", before.cast("int"))
    place = F.row_number().over(Window.partitionBy("source").orderBy("key"))
    equal = placed.filter(tied).withColumn("extra", (place <= F.col("last.n")).cast("int"))
    return clear.unionByName(equal).select(
        "row.*", "size", "source_size", "target",
        ((F.col("epochs") + F.col("extra")) * F.col("size")).cast("long").alias("taken"),
    )
