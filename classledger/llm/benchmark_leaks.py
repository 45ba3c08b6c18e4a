"""Finding and removing benchmark passages in a corpus.

The benchmark's windows of normalised words are small enough to hold in memory,
so they are broadcast as a hash set and every document is scanned once, with no
shuffle. A benchmark beyond ``MAX_WORDS`` is broadcast part by part, one scan
for each, so the memory it needs stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import packed, stage

MAX_WORDS = 5_000_000  # benchmark words broadcast at once

# A word is a run of ASCII digits, ASCII letters in either case and all non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FOUND = "struct<n_words: bigint, hits: array<struct<start: int, end: int, item: string>>>"


def normalised_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().translate(_LOWER).split()


def window_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each window of ``n`` word numbers."""
    total = np.zeros(len(ids) - n + 1, np.uint64)
    for k in range(n):
        total = (total ^ ids[k:len(ids) - n + 1 + k]) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


class WindowIndex:
    """The windows of a set of benchmark items: a vocabulary, and the items of each window by its word numbers."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.words: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in normalised_words(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                self.items[tuple(ids[i:i + n])].add(item)
        by_length = defaultdict(list)
        for w in self.items:
            by_length[len(w)].append(w)
        self.hashes = {n: np.unique(window_hashes(np.array(ws, np.uint64).ravel(), n)[::n]) for n, ws in by_length.items()}

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, str]]]:
        """Number of words, and where items occur: first word, word after the last, item.

        Overlapping windows of an item come as one stretch. Hash matches are
        confirmed by the word numbers themselves.
        """
        words = normalised_words(text)
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            found = window_hashes(ids, n)
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for i in np.flatnonzero(hashes[place] == found).tolist():
                for item in self.items.get(tuple(ids[i:i + n].tolist()), ()):
                    places[item].append((i, i + n))
        stretches = []
        for item, own in places.items():
            # An item id can have windows of several lengths, each found from the left.
            start, end = min(own)
            for a, b in sorted(own):
                if a > end:
                    stretches.append((start, end, item))
                    start = a
                end = max(end, b)
            stretches.append((start, end, item))
        return len(words), sorted(stretches)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", keep: Sequence[str] | None = None, max_words: int = MAX_WORDS) -> DataFrame:
    """Every document with the benchmark passages it holds.

    Adds ``n_words``, ``hits`` (word stretches ``start``, ``end`` and their
    ``item``), ``n_hit`` (words inside any stretch) and ``items`` (distinct item
    ids as sorted strings). An item shorter than ``window`` words is one window.
    Null or wordless texts and items match nothing, a null item id is listed as
    an empty string, repeated items count once, equal documents get equal
    results, and input columns named like added ones are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(F.col(item_text), F.lit("")))
    size = benchmark.agg(F.sum(F.regexp_count(F.col(item_text), F.lit(r"[^\s]+")))).first()[0] or 0
    parts = max(1, -(-size // max_words))
    found = docs.select(packed(docs, ("n_words", "hits", "n_hit", "items"), keep), F.col(text).alias("text"))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part) if parts > 1 else items
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(map(tuple, own.toLocalIterator()), window))
        scan = F.udf(lambda t, index=index: index.value.find(t), FOUND)
        found = found.withColumn("new", scan("text"))
        hits = F.concat("hits", "new.hits") if part else F.col("new.hits")
        found = found.select("row", "text", F.col("new.n_words").alias("n_words"), hits.alias("hits"))
        if part < parts - 1:
            found = stage(found, "leaks")
    covered = F.aggregate(
        F.sort_array("hits"), F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda s, h: F.struct(F.greatest(s["upto"], h["end"]).alias("upto"),
                              (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(s["upto"], h["start"]))).alias("n")),
        lambda s: s["n"])
    return found.select("row.*", "n_words", "hits", covered.alias("n_hit"),
                        F.sort_array(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("items"))


def cut_words(text: str | None, hits) -> str | None:
    """The text without the stretches of words in ``hits``."""
    if not hits:
        return text
    spans = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for h in sorted(hits):
        start, end = spans[h[0]][0], spans[h[1] - 1][1]
        out.append(text[at:max(at, start)])
        at = max(at, end)
    return "".join(out) + text[at:]


def remove_leaks(docs: DataFrame, benchmark: DataFrame, whole: bool = True, text: str = "text", **options) -> DataFrame:
    """The documents without benchmark passages, with their own columns only.

    With ``whole`` a document that holds a passage is dropped; otherwise only the
    passages are cut out of its text. Options are those of :func:`find_leaks`.
    """
    names = docs.columns
    found = find_leaks(docs.select(F.struct(*names).alias("doc"), F.col(text).alias("text")), benchmark, text="text", **options)
    if whole:
        return found.filter(F.col("n_hit") == 0).select("doc.*")
    cut = F.udf(cut_words, "string")
    return found.select(*[
        (F.when(F.col("n_hit") > 0, cut("text", "hits")).otherwise(F.col("text")) if c == text else F.col("doc")[c]).alias(c)
        for c in names])
