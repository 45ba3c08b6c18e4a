"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

Documents with equal n-gram sets are one set from the start. The others are
found in three steps.

1. *Index lists by position.* The hash space of n-grams is cut into so many
   blocks that two sets above the threshold must agree on a whole block: they
   differ in fewer n-grams than there are blocks. A list holds the sets with the
   same content in the same block, and only sets of similar size share lists, so
   n-grams and passages that many documents have in common link nothing alone.
2. *Neighbourhoods.* The first set of a list gathers its members. Sets above the
   threshold share a list, so they meet in the neighbourhood of its first set,
   which a set joins once however many lists they share. Neighbourhoods are not
   joined to each other, so they do not grow into one another with the corpus.
3. *Answers from answers.* Inside a neighbourhood the overlaps of a set with all
   others are derived from those of the set before it by the n-grams in which the
   two differ, and posting lists are skipped up to the sizes that can match.
   Large neighbourhoods are cut into blocks that are compared by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classledger.llm.components import connected_components
from classledger.llm.staging import packed, small_side, stage
from classledger.llm.streams import by_key, frames

BLOCK_NGRAMS = 2_000_000  # n-grams of a neighbourhood that one task compares at once
FEW_BLOCKS = 16

MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * MIX[2]
    return x ^ (x >> np.uint64(29))


def ngram_sequence(text: str | None, n: int) -> np.ndarray:
    """64-bit hashes of the n-grams of a text's words in order; of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()  # bytes.lower() changes A-Z only
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    if not n:
        return hashes
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = scramble(total * MIX[0] + hashes[k:len(words) - n + 1 + k])
    return total


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams."""
    return np.unique(ngram_sequence(text, n))


@lru_cache(100_000)
def level_of(size: int, num: int, den: int) -> tuple[int, int, int]:
    """Level of a set size, and the first sizes of the next two levels.

    Levels are so wide that sets above the threshold lie in the same level or in neighbouring ones.
    """
    level, after = 0, den // num + 1
    while size >= after:
        level, after = level + 1, after * den // num + 1
    return level, after, after * den // num + 1


def block_keys(ngrams: np.ndarray, num: int, den: int) -> list[int]:
    """Keys of the index lists that hold a set: one for each block, in its own level and in the next.

    Two sets of at most ``s`` n-grams above the threshold differ in at most
    ``2 * s * (den - num) / (den + num)``; with one block more than that they
    agree on a block. With a single block only equal sets could match, and those
    are one set already. Empty blocks would tie unrelated sets, so they count only
    while blocks are few; with more than ``FEW_BLOCKS``, two sets above the
    threshold agree on several, and the chance that all of those are empty is
    below one in a million.
    """
    level, after, later = level_of(len(ngrams), num, den)
    keys = []
    for lv, largest in ((level, after - 1), (level + 1, later - 1)):
        blocks = 2 * largest * (den - num) // (den + num) + 1
        if blocks > 1:
            # The top bits give the block, so sorted n-grams are in block order.
            block = ((ngrams >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int64)
            sums = np.zeros(blocks, np.uint64)
            np.add.at(sums, block, scramble(ngrams))
            place = np.arange(blocks, dtype=np.uint64) + np.uint64(lv << 32)
            own = scramble(sums + scramble(place * MIX[1])).view(np.int64)
            keys.append(own if blocks <= FEW_BLOCKS else own[np.bincount(block, minlength=blocks) > 0])
    return np.concatenate(keys).tolist() if keys else []


def describe(text: str | None, n: int, num: int, den: int) -> tuple[int, bytes, list[int]]:
    """Size and 128-bit hash of a text's n-gram set, and its index keys."""
    ngrams = ngram_set(text, n)
    return len(ngrams), xxhash.xxh128_digest(ngrams.tobytes()), block_keys(ngrams, num, den) if len(ngrams) else []


def links(ids: list[int], sets: list[np.ndarray], sides: list[int], num: int, den: int) -> list[tuple[int, int]]:
    """Edges that join the sets above the threshold into their components.

    ``sides`` tells the blocks apart: with two of them only pairs across count.
    The overlaps of all sets with the present one are kept as counts. Moving on
    to the next set changes them by the posting lists of the n-grams in which the
    two differ, or they are counted afresh if that is less work.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sides = sizes[order], np.array(sides)[order]
    sets, ids = [sets[i] for i in order], [ids[i] for i in order]
    n = len(sets)
    ngrams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(n), sizes)
    # Posting lists one after the other, each by set size, so that a range of sizes is a slice.
    by_ngram = np.argsort(numbers, kind="stable")
    posted, starts = of[by_ngram], np.searchsorted(numbers[by_ngram], np.arange(len(ngrams) + 1))
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    useful = np.diff(starts) > 1
    own = [x[useful[x]] for x in own]

    label, edges = np.arange(n), []
    across = len(set(sides.tolist())) > 1
    # Similar sets follow each other: those that share their smallest n-grams.
    walk = sorted(range(n), key=lambda i: tuple(own[i][:4].tolist()))
    counts, last = None, None

    def tally(which):
        lists = [posted[starts[x]:starts[x + 1]] for x in which]
        return np.bincount(np.concatenate(lists), minlength=n) if lists else np.zeros(n, np.int64)

    for i in walk:
        if last is not None:
            gone, new = np.setdiff1d(own[last], own[i], True), np.setdiff1d(own[i], own[last], True)
        if last is None or len(gone) + len(new) >= len(own[i]):
            counts = tally(own[i])
        else:
            counts = counts - tally(gone) + tally(new)
        last = i
        lo = np.searchsorted(sizes, -(-sizes[i] * num // den))
        hi = np.searchsorted(sizes, sizes[i] * den // num, side="right")
        both = counts[lo:hi]
        match = den * both >= num * (sizes[i] + sizes[lo:hi] - both)
        if across:
            match &= sides[lo:hi] != sides[i]
        near = lo + np.flatnonzero(match)
        merged, where = np.unique(label[near], return_index=True)
        for other, j in zip(merged.tolist(), near[where].tolist()):
            if other != label[i]:
                edges.append((ids[i], ids[j]))
                label[label == other] = label[i]
    return edges


def neighbourhoods(lists: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the first set of a shared list) for each list of ``lists`` (``id``, ``key``) that a set is in."""
    first = F.first("id").over(Window.partitionBy("key").orderBy("id"))
    gathered = stage(lists.select("id", first.alias("component")).filter("id != component").distinct(), "gathered")
    return gathered.unionByName(gathered.select(F.col("component").alias("id"), "component").distinct())


def linked(members: DataFrame, texts: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Links inside neighbourhoods as edges ``a``, ``b``; ``members`` has ``component``, ``id`` and ``size``, ``texts`` ``id`` and ``text``.

    A neighbourhood of more than ``BLOCK_NGRAMS`` n-grams is dealt out to parts
    by id, and every pair of parts is compared on its own.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (
        members.join(parts, "component").withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id")
        .join(texts, "id").select("component", "i", "j", "part", "id", "text")
    )

    def compare(batches):
        def edges():
            for _, rows in by_key(batches, 3):
                sides, ids, texts = zip(*(row[3:] for row in rows))
                if len(ids) > 1:
                    yield from links(list(ids), [ngram_set(t, n) for t in texts], list(sides), num, den)

        return frames(edges(), "a bigint, b bigint")

    keys = ("component", "i", "j")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n: int = 5, threshold: tuple[int, int] = (80, 100), doc_id: str = "doc_id",
                    text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with its near-duplicate component.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles (A-Z lower-cased) is at least ``threshold``, a fraction.
    Adds ``n_shingles``, the size of the set, and ``component_id``, the smallest
    document id that links reach. Ids are integers and should be unique.
    Documents without words are linked with nothing; a document with a null id
    has a null component. Equal rows are linked, and input columns named like
    added ones are replaced.
    """
    num, den = threshold
    about = F.udf(lambda t: describe(t, n, num, den), "struct<size: int, content: binary, keys: array<bigint>>")
    described = stage(
        docs.select(packed(docs, ("n_shingles", "component_id"), keep), F.col(doc_id).cast("long").alias("id"),
                    about(F.col(text)).alias("x")).select("row", "id", "x.*"), "sets")

    # One set per content; the smallest id that has it stands for it.
    sets = stage(
        described.filter((F.col("size") > 0) & F.col("id").isNotNull())
        .groupBy("content").agg(F.min("id").alias("id"), F.first("size").alias("size")), "distinct-sets")
    keys = described.filter(F.size("keys") > 0).join(small_side(sets.select("id")), "id", "left_semi")
    near = neighbourhoods(keys.select("id", F.explode("keys").alias("key")))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    near = stage(near.join(sets.select("id", "size"), "id"), "neighbours")
    texts = texts.join(small_side(near.select("id").distinct()), "id", "left_semi")
    found = connected_components(linked(near, texts, n, num, den))

    of_content = sets.join(found, "id", "left").select(
        F.col("content").alias("same"), F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return described.join(of_content, F.col("content") == F.col("same"), "left").select(
        "row.*", F.when(F.col("size") > 0, own).otherwise(F.col("id")).alias("component_id"),
        F.col("size").cast("long").alias("n_shingles"))


def first_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each component of :func:`near_duplicates`: that with the smallest id.

    Of rows with that same id one stays, and documents with a null id stay. Only
    ids are compared; texts are read once more, to leave out the others.
    """
    found = stage(near_duplicates(docs, doc_id=doc_id, keep=[doc_id], **options).filter(F.col(doc_id).isNotNull()), "components")
    later = small_side(stage(found.filter(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct(), "later"))
    repeated = small_side(stage(found.groupBy(doc_id).count().filter("count > 1").select(doc_id), "repeated"))
    first = docs.join(later, doc_id, "left_anti")
    once = first.join(repeated, doc_id, "left_anti")
    return once.unionByName(first.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id])).select(*docs.columns)
