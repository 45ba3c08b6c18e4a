"""Resampling a corpus towards a target distribution by importance weights.

Texts are bags of word n-grams hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus; a
document's weight is the sum of its gains, looked up in one array. Adding Gumbel
noise and taking the highest scores draws without replacement in proportion to
the weights. The cutoff score is found exactly by weighted medians of medians, so
only the documents drawn are ever sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.llm.benchmark_leaks import normalised_words
from classledger.llm.staging import packed, stage
from classledger.operators.merge import row_number_in_order

LOWEST = -(1 << 63)


def feature_buckets(words: Sequence[bytes], buckets: int) -> np.ndarray:
    """CRC-32 modulo ``buckets`` of every run of one to three words joined by blanks."""
    following = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, following, one))  # a checksum is carried on from the shorter run
    three = list(map(crc32, following[1:], two))
    return np.fromiter(chain(one, two, three), np.int64, len(one) + len(two) + len(three)) % buckets


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all texts; tasks send one total per bucket."""

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in batch["text"]:
                totals += np.bincount(feature_buckets(normalised_words(t), buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "n": totals[used]})

    counts = texts.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "bucket int, n bigint")
    found = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequency in the target to that in the corpus."""
    s, t, buckets = float(corpus.sum()) + len(corpus), float(target.sum()) + len(corpus), zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in buckets], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a standard Gumbel number that depends on the seed and the document's id only."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighted_median(medians: list[tuple[int, int]]) -> int:
    """Median of ``(value, weight)`` pairs."""
    half, upto = sum(n for _, n in medians) / 2, 0
    for value, n in sorted(medians):
        upto += n
        if upto >= half:
            break
    return value


def kth_highest(values: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th highest number of a one-column table, and how many rows equal to it are among the ``k`` highest.

    Every partition sends the median of what may still hold the answer. At least a
    quarter of that lies on either side of their median, weighted by what each
    partition has left, so each pass discards a quarter or more, about half as a
    rule. The driver sees one row per partition and pass.
    """
    column = values.columns[0]
    low, high, pivot = LOWEST, None, LOWEST  # the answer is above ``low`` and below ``high``

    def split(batches):
        parts = [b[column].to_numpy() for b in batches]
        x = np.concatenate(parts) if parts else np.empty(0, np.int64)
        x = x[(x > low) & (x < high)] if high is not None else x[x > low]
        above, below = x[x > pivot], x[x < pivot]
        half = [int(np.partition(s, len(s) // 2)[len(s) // 2]) if len(s) else 0 for s in (above, below)]
        yield pd.DataFrame([(len(above), half[0], len(x) - len(above) - len(below), len(below), half[1])],
                           columns=["n_above", "above", "n_equal", "n_below", "below"])

    while True:
        parts = values.mapInPandas(split, "n_above bigint, above bigint, n_equal bigint, n_below bigint, below bigint").collect()
        n_above, n_equal = sum(p.n_above for p in parts), sum(p.n_equal for p in parts)
        if k <= n_above:
            low, pivot = pivot, weighted_median([(p.above, p.n_above) for p in parts if p.n_above])
        elif k <= n_above + n_equal:
            return pivot, k - n_above
        else:
            k -= n_above + n_equal
            high, pivot = pivot, weighted_median([(p.below, p.n_below) for p in parts if p.n_below])


def resample(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), min_words: int = 20, buckets: int = 10_000,
             seed: int = 42, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """All documents with their importance weight, and the rank of those drawn.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased. ``share`` of the documents with ``min_words`` words or more is
    drawn, rounded down. Adds ``n_features``, ``weight``, ``score`` (weight plus
    noise, both in thousandths) and ``rank``: 1 for the highest score, equal scores
    by id, null for documents not drawn. Runs agree.

    Null, empty and wordless texts have no features, weight 0 and are never drawn;
    neither is a document with a null id. Long texts are read whole. Rows that share
    an id are drawn in any order. An empty corpus gives an empty table, an empty
    target leaves only the frequency in the corpus to judge by, and input columns
    named like added ones are replaced.
    """
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint, score bigint")
    def weigh(ids: pd.Series, texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for i, has_id, t in zip(ids, known, texts):
            words = normalised_words(t)
            found = feature_buckets(words, buckets)
            weight = int(gain[found].sum())
            rows.append((len(words), len(found), weight, weight + noise(i if has_id else None, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    number = F.col(doc_id).cast("long")
    scored = stage(
        docs.select(packed(docs, ("n_features", "weight", "score", "rank"), keep), number.alias("id"),
                    weigh(F.coalesce(number, F.lit(0)), F.col(text).cast("string"), number.isNotNull()).alias("x"))
        .select("row", "id", "x.*"), "scores")

    eligible = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    k = scored.filter(eligible).count() * share[0] // share[1]
    if k:
        cutoff, n_last = kth_highest(scored.filter(eligible).select("score"), k)
        last = scored.filter(eligible & (F.col("score") == cutoff)).select((-F.col("id")).alias("id"))
        last_id = -kth_highest(last, n_last)[0]
        drawn = eligible & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("id") <= last_id)))
    else:
        drawn = F.lit(False)
    # Null ids and scores do not occur among the drawn, and the condition is never null.
    scored = scored.withColumn("drawn", F.coalesce(drawn, F.lit(False)))
    winners = scored.filter("drawn").withColumn("place", F.struct((-F.col("score")).alias("score"), "id"))
    ranked = row_number_in_order(winners, "place", "rank").withColumn("rank", F.when(F.col("rank") <= k, F.col("rank").cast("long")))
    others = scored.filter("not drawn").withColumn("rank", F.lit(None).cast("long"))
    columns = ("row.*", "n_features", "weight", "score", "rank")
    return others.select(*columns).unionByName(ranked.select(*columns))
