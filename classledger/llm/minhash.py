"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. *Signatures.* Every n-gram deals the signature's components out in an order of
   its own, so it gives each component a different rank, and a component keeps the
   lowest rank it is given. Ranks of one n-gram are correlated, which makes the
   share of equal components a steadier estimate of the Jaccard similarity than
   independent hashes give. Ranks are dealt lowest first, so a text is done as soon
   as no component can get a lower one: after a few steps, or one for a long text.
2. *Bands.* Documents that agree on a whole band of components share a bucket. The
   bucket's first document leads it, and a document joins each of its leaders once,
   however many buckets they share.
3. *Verification.* Inside a leader's group the full n-gram sets are compared. Each
   link found takes a document out of the search, so a group of near copies costs
   a few passes over it and not one for every pair.
4. *Grouping.* Links of all groups are united into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.llm.components import connected_components
from classledger.llm.set_join import MIX, ngram_set, scramble
from classledger.llm.staging import packed, small_side, stage
from classledger.llm.streams import by_key, frames

COMPONENTS = 240  # of a signature; at most 256
MISS = 1e-7  # accepted chance that two documents just at the threshold share no band
BATCH_NGRAMS = 8192  # ranked at once
BLOCK_NGRAMS = 1_000_000  # of a leader's group that one task holds twice at most


def band_rows(threshold: float) -> int:
    """Most components a band can have so that a pair at the threshold is missed with a chance of ``MISS`` at most."""
    rows = 1
    while (1 - threshold ** (rows + 1)) ** (COMPONENTS // (rows + 1)) <= MISS:
        rows += 1
    return rows


def batches_by_size(sets: Sequence[np.ndarray]) -> Iterator[list[int]]:
    """Numbers of the non-empty sets, in batches of about ``BATCH_NGRAMS`` n-grams and similar sizes."""
    batch, total = [], 0
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        if len(sets[i]):
            if batch and total + len(sets[i]) > BATCH_NGRAMS:
                yield batch
                batch, total = [], 0
            batch.append(i)
            total += len(sets[i])
    if batch:
        yield batch


def lower_ranks(signatures: np.ndarray, owner: np.ndarray, ngrams: np.ndarray) -> None:
    """Let n-grams lower the signatures of the sets that own them.

    Step ``j`` gives every n-gram's next component (drawn from those it has not
    served, as in a shuffle) the rank ``j`` plus a fraction.
    """
    n, m = signatures.shape
    ranks = signatures.reshape(-1)
    unserved = np.tile(np.arange(m, dtype=np.uint8), (len(ngrams), 1))
    every = np.arange(len(ngrams))
    for j in range(m):
        drawn = scramble(ngrams + np.uint64(int(MIX[1]) * (j + 1) % (1 << 64)))
        pick = j + ((drawn >> np.uint64(32)) * np.uint64(m - j) >> np.uint64(32)).astype(np.int64)
        component = unserved[every, pick]
        unserved[every, pick] = unserved[:, j]
        np.minimum.at(ranks, owner * m + component, np.uint64(j << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        if int(ranks.max()) >> 32 <= j:
            break


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set of n-gram hashes, one row each; an empty set has the highest ranks."""
    found = np.full((len(sets), COMPONENTS), np.iinfo(np.uint64).max)
    for batch in batches_by_size(sets):
        part = found[batch]
        ngrams = np.concatenate([sets[i] for i in batch])
        owner = np.repeat(np.arange(len(batch)), [len(sets[i]) for i in batch])
        for at in range(0, len(ngrams), BATCH_NGRAMS):  # more than one step for a long text only
            lower_ranks(part, owner[at:at + BATCH_NGRAMS], ngrams[at:at + BATCH_NGRAMS])
        found[batch] = part
    return found


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """Bucket of each signature in each band."""
    bands = found.shape[1] // rows
    cells = found[:, :bands * rows].reshape(len(found), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), cells.shape[:2])
    for k in range(rows):
        keys = scramble(keys * MIX[0] + cells[:, :, k])
    return keys.view(np.int64)


def sketch(texts: pd.Series, n: int, num: int, den: int) -> pd.DataFrame:
    """Size and 128-bit hash of each text's n-gram set, and its buckets.

    A set so small that only an equal one can match has no buckets.
    """
    sets = [ngram_set(t, n) for t in texts]
    may_match = [len(s) * (den - num) >= num for s in sets]
    keys = iter(band_keys(signatures([s for s, m in zip(sets, may_match) if m]), band_rows(num / den)))
    return pd.DataFrame({
        "size": np.array([len(s) for s in sets], np.int32),
        "content": [xxhash.xxh128_digest(s.tobytes()) for s in sets],
        "keys": [next(keys) if m else np.empty(0, np.int64) for m in may_match],
    })


def links(ids: Sequence[int], sets: Sequence[np.ndarray], num: int, den: int) -> Iterator[tuple[int, int]]:
    """Pairs that join the sets above the threshold into their components.

    From a first set the search goes on to those linked to it, and so on. A set is
    compared only with those that no link has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    ngrams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(ngrams), np.int32)
    rest, reached = np.arange(len(sets)), []
    while len(rest):
        if not reached:
            reached, rest, numbers = [int(rest[0])], rest[1:], numbers[sizes[rest[0]]:]
            continue
        i = reached.pop()
        inside[own[i]] = 1
        both = np.add.reduceat(inside[numbers], np.cumsum(sizes[rest]) - sizes[rest])
        inside[own[i]] = 0
        near = den * both >= num * (sizes[i] + sizes[rest] - both)
        if near.any():
            for k in rest[near].tolist():
                reached.append(k)
                yield ids[i], ids[k]
            numbers, rest = numbers[np.repeat(~near, sizes[rest])], rest[~near]


def led_groups(keys: DataFrame) -> DataFrame:
    """``leader``, ``id`` and ``size`` of documents in shared buckets; ``keys`` has ``id``, ``size`` and ``key``."""
    buckets = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    buckets = stage(buckets.select("key", "leader"), "buckets")
    return stage(keys.join(small_side(buckets), "key").select("leader", "id", "size").distinct(), "led-groups")


def verified(groups: DataFrame, texts: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Links inside the groups of leaders as edges ``a``, ``b``, confirmed on full n-gram sets.

    A group of more than ``BLOCK_NGRAMS`` n-grams is dealt out to parts, and every
    two parts are searched together by a task of their own.
    """
    parts = groups.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != F.col("part")))
    dealt = groups.join(parts, "leader").withColumn("part", part).withColumn("other", F.explode(others)).select(
        "leader", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "id")

    def search(batches):
        def found():
            for _, rows in by_key(batches, 3):
                ids, own = zip(*(row[3:] for row in rows))
                if len(ids) > 1:
                    yield from links(ids, [ngram_set(t, n) for t in own], num, den)

        return frames(found(), "a bigint, b bigint")

    keys = ("leader", "i", "j")
    return dealt.join(texts, "id").select(*keys, "id", "text").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        search, "a bigint, b bigint")


def minhash_duplicates(docs: DataFrame, n: int = 5, threshold: tuple[int, int] = (80, 100), doc_id: str = "doc_id",
                       text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its near-duplicate component.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles (A-Z lower-cased; a text of fewer words is one shingle) is
    at least ``threshold``, a fraction. Adds ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept``, true for that document. No link
    below the threshold is made; one just at it is missed with a chance below
    ``MISS``, a closer one more rarely still.

    Null, empty and blank texts have no shingles and are linked with nothing. Equal
    texts are always linked, and long texts are read whole. Ids are integers and
    should be unique: rows that share an id share a component. A document with a
    null id has a null component and is kept. An empty table gives an empty one,
    and input columns named like added ones are replaced.
    """
    num, den = threshold

    @F.pandas_udf("size int, content binary, keys array<bigint>")
    def about(texts: pd.Series) -> pd.DataFrame:
        return sketch(texts, n, num, den)

    sketched = stage(
        docs.select(packed(docs, ("n_shingles", "component_id", "kept"), keep), F.col(doc_id).cast("long").alias("id"),
                    about(F.col(text).cast("string")).alias("x")).select("row", "id", "x.*"), "sketches")

    # One set per content; the smallest id that has it stands for it.
    sets = stage(
        sketched.filter((F.col("size") > 0) & F.col("id").isNotNull())
        .groupBy("content").agg(F.min("id").alias("id")), "distinct-sets")
    keys = sketched.filter(F.size("keys") > 0).join(small_side(sets.select("id")), "id", "left_semi")
    groups = led_groups(keys.select("id", "size", F.explode("keys").alias("key")))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = connected_components(verified(groups, texts.join(small_side(groups.select("id").distinct()), "id", "left_semi"), n, num, den))

    of_content = sets.join(found, "id", "left").select(
        F.col("content").alias("same"), F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("size") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id"))
    return sketched.join(of_content, F.col("content") == F.col("same"), "left").select(
        "row.*", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
