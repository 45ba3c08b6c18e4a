"""How text filters interact: what each one removes in every order they could run in.

Texts are measured in one pass of a finite-state transducer over their UTF-8
bytes, driven by tables. Documents are then counted by the set of filters they
fail. There are at most ``2 ** n`` such sets, so all ``n!`` orders are worked out
from those counts, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import small_side, stage

# Byte classes. A byte inside a code point (0x80-0xBF) belongs to the word around it.
BLANK, CAPITAL, SYMBOL, INSIDE, OTHER = range(5)
CLASS_OF = np.full(256, OTHER, np.uint8)
CLASS_OF[list(b" \t\n\v\f\r")] = BLANK
CLASS_OF[65:91] = CAPITAL
CLASS_OF[list(b"#$%&*|")] = SYMBOL
CLASS_OF[0x80:0xC0] = INSIDE

# Two states, between words and in a word. A move is a state and a class; its
# number is 5 * state + class, and its row says what it adds to each count.
COUNTS = ("n_words", "n_capitals", "n_code_points", "n_symbols")
ADDS = np.array([
    # between words
    (0, 0, 1, 0), (1, 1, 1, 0), (1, 0, 1, 1), (1, 0, 0, 0), (1, 0, 1, 0),
    # in a word
    (0, 0, 1, 0), (0, 1, 1, 0), (0, 0, 1, 1), (0, 0, 0, 0), (0, 0, 1, 0),
])
STARTS_WORD = np.arange(10) // 5 * 5 == 0
STARTS_WORD[BLANK] = False
ENDS_WORD = np.arange(10) == 5 + BLANK

MEASURES = "n_words bigint, n_capitals bigint, n_code_points bigint, n_symbols bigint, n_distinct bigint, content binary"


def measure(text: str | None) -> tuple:
    """Words, capitals, code points, symbols and distinct words of a text, and its SHA-256; a null text is empty."""
    data = (text or "").encode()
    classes = CLASS_OF[np.frombuffer(data + b" ", np.uint8)]  # the last blank ends the last word
    # Every byte but a blank leads into a word, so the state before a byte follows from the byte before it.
    moves = classes.copy()
    moves[1:] += 5 * (classes[:-1] != BLANK).astype(np.uint8)
    counts = np.bincount(moves, minlength=10) @ ADDS
    starts, ends = np.flatnonzero(STARTS_WORD[moves]), np.flatnonzero(ENDS_WORD[moves])
    # A set compares the bytes of spans with equal hashes.
    words = {data[a:b] for a, b in zip(starts.tolist(), ends.tolist())}
    n_words, n_capitals, n_code_points, n_symbols = counts.tolist()
    return n_words, n_capitals, n_code_points - 1, n_symbols, len(words), hashlib.sha256(data).digest()


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``id``, ``part``, the measures of each text, and ``is_copy``: a smaller id has the same text."""

    @F.pandas_udf(MEASURES)
    def about(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    texts = stage(
        docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                    about(F.col(text).cast("string")).alias("x")).select("id", "part", "x.*"), "measures")
    copied = stage(texts.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
                   .select("content", "first"), "copied-texts")
    return texts.join(small_side(copied), "content", "left").withColumn(
        "is_copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False))).drop("content", "first")


def default_filters() -> dict[str, Column]:
    """When a measured document fails: too short, repetitive, shouting, with markup symbols, or a copy."""
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }


def all_orders(filters: str) -> Column:
    """An array with each step of each order: the order, the step, its filter's bit and the bits before it."""
    bit = {f: 1 << i for i, f in enumerate(filters)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "bit": bit[f], "before": sum(bit[x] for x in order[:k])}
             for order in permutations(filters) for k, f in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, doc_id: str = "doc_id",
                  text: str = "text", part: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    ``filters`` maps one-letter names to conditions on the columns of
    :func:`measured` under which a document fails (at most seven, since all
    orders are listed). ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each
    1 or 0; of several labels of a document the highest count.

    One row per ``part``, ``filter_order`` and ``step``: documents ``kept`` after
    the step, ``removed`` by it, ``redundant`` (they fail its filter but were
    removed before), ``unique_fails`` (they fail no other filter), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, what its filter removes
    summed over all orders. Counts of zero have their row. A null part counts as
    the empty one, a null text as empty, and every row of a repeated document
    counts. An empty table gives an empty one; only the named columns are read.
    """
    filters = default_filters() if filters is None else dict(filters)
    failed = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    by_failures = (
        measured(docs, doc_id, text, part).select("id", "part", failed.alias("failed")).join(marks, "id", "left")
        .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                                       F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    steps = by_failures.withColumn("at", F.explode(all_orders("".join(filters)))).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) > 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) > 0
    removed = fails & ~earlier

    def total(condition: Column, n: str | Column = "n") -> Column:
        return F.sum(F.when(condition, n if isinstance(n, Column) else F.col(n)).otherwise(F.lit(0))).cast("long")

    # The filters that a document fails are each first among them in the same number of orders.
    first = F.col("n") * (F.lit(factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(removed).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"), total(fails, first).alias("shapley"))
