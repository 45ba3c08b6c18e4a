"""Removing lines that many sites share.

How widely a line is spread is estimated by HyperLogLog sketches of its sites,
built per task and merged by the aggregation, so a line on every page costs no
more than one on two. Lines whose estimate lies near the threshold are counted
exactly before anything is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import BROADCAST_ROWS, let, packed, stage

LOG_REGISTERS = 10  # sketch size; standard error 1.04 / sqrt(2 ** LOG_REGISTERS), about 3 %
NEAR = 0.15  # estimates within this share of the threshold are counted exactly


def without_blanks(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def line_keys(text: Column) -> Column:
    """64-bit hashes of a text's lines without their outer blanks; 0 for a blank line."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: let(
        without_blanks(line), lambda bare: F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines found on ``min_sites`` sites or more; ``lines`` has ``line`` and ``site`` (a hash)."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sites"))
    spread = stage(sketches.select("line", F.hll_sketch_estimate("sites").alias("n")).filter(F.col("n") >= min_sites * (1 - NEAR)),
                   "line-spread")
    sure = spread.filter(F.col("n") > min_sites * (1 + NEAR)).select("line")
    near = spread.filter(F.col("n") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    return sure.unionByName(exact.select("line"))


def marked(body: DataFrame, lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``body`` with ``mask``: for each line of ``keys`` whether it is in ``shared``.

    Up to ``BROADCAST_ROWS`` shared lines (8 bytes each) go to every task, and
    texts are cleaned where they lie. More of them are brought to the texts by
    a join on the text's digest.
    """
    spark = body.sparkSession
    if shared.count() > BROADCAST_ROWS:
        per_text = lines.join(shared, "line").groupBy("digest").agg(F.collect_list("line").alias("shared"))
        joined = body.join(per_text.withColumnRenamed("digest", "same"), F.col("digest") == F.col("same"), "left")
        return joined.withColumn("mask", F.transform("keys", lambda k: F.coalesce(F.array_contains("shared", k), F.lit(False))))
    known = spark.sparkContext.broadcast(np.sort(np.array([row.line for row in shared.collect()], np.int64)))

    def is_shared(keys: pa.Array) -> pa.Array:
        flat = keys.flatten().to_numpy(zero_copy_only=False)
        at = np.searchsorted(known.value, flat)
        hit = np.zeros(len(flat), bool)
        inside = at < len(known.value)
        hit[inside] = known.value[at[inside]] == flat[inside]
        ends = np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hit))

    return body.withColumn("mask", F.arrow_udf(is_shared, "array<boolean>")("keys"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 8, text: str = "text", site: str = "source",
                        keep: list[str] | None = None) -> DataFrame:
    """Every document without the lines that ``min_sites`` sites or more share.

    Returns the input columns (or ``keep``) with the new text, and
    ``n_removed``, the number of lines taken out. Copies of a whole text count
    for one site, whatever their number, so a text that was only copied keeps
    its lines; that is left to document deduplication. A text of nothing but
    shared lines becomes empty. Null and blank texts stay, lines differ only by
    more than outer blanks, a null site is a site of its own, equal rows get
    equal results, an empty table gives an empty one, and a text may be of any
    length.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "n_removed"]
    body = docs.select(packed(docs, ("n_removed", text), keep), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("digest"),
                       F.xxhash64(site).alias("site"), line_keys(F.col(text)).alias("keys"))
    texts = body.groupBy("digest").agg(F.min("site").alias("site"), F.any_value(F.array_distinct("keys")).alias("keys"))
    lines = stage(texts.select("digest", "site", F.explode("keys").alias("line")).filter("line != 0"), "lines")
    shared = stage(spread_lines(lines.select("line", "site"), min_sites), "shared-lines")

    cut = marked(body, lines, shared).withColumn("n_removed", F.size(F.filter("mask", lambda m: m)).cast("long"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.get("mask", i)), "\n")
    new = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    return cut.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in names], "n_removed")
