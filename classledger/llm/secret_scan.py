"""Finding secrets in texts: known forms by pattern, unknown ones by entropy.

Candidate strings are measured with a sliding window. The Shannon entropy of
each window comes from the counts of the one before: a step changes the count of
the character that enters and of the one that leaves. A string is a secret if
one of its windows reaches the entropy that random strings of its character
class have. Ordinary long words, plain numbers, paths and file names made of
them, and documented examples are on the allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import let, packed

# kind: pattern, the group whose length counts, its least length
KNOWN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# class: its characters, and the bits per character from which a window counts as random
CLASSES = {
    "hex": ("0123456789abcdef", 2.8),
    "upper hex": ("0123456789ABCDEF", 2.8),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567=", 3.4),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz_-", 3.6),
    "upper base36": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_-", 3.6),
    "base64": ("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/=_-", 3.8),
}
ALLOWED = (
    r"[^0-9]*",  # words, also joined ones
    r"[0-9_=/+-]*",  # numbers and rulers
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}",
    r".*EXAMPLE.*",  # keys from documentation
)
SEPARATORS = "[/_=+-]+"
# What paths, slugs and file names have between separators: words, numbers, and short words with a short number.
PLAIN_PART = "^(?:[A-Z]?[a-z]*|[A-Z]+|[0-9]+|[A-Z]?[a-z]{1,14}[0-9]{1,4})$"

SPAN = "struct<start: int, order: int, kind: string, end: int, value: string>"


def matches(text: Column, pattern: str, kind: str, order: int, group: int = 0, least: int = 0) -> Column:
    """Places of all matches of a pattern whose ``group`` has ``least`` characters or more.

    Splitting the text at the matches gives what lies between them; the places
    are sums of these lengths, in characters.
    """
    def placed(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["before"])
        end = start + F.char_length(m["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), m["whole"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(m["counted"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"))
    found = F.filter(found, lambda m: m["whole"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, placed, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def highest_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters in a row.

    With counts ``c`` the entropy is ``log2(window) - sum(c * log2(c)) / window``;
    the counts and the sum are carried from window to window.
    """
    weigh = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def step(codes: Column):
        def move(s: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
            gone = F.coalesce(F.get(s["counts"], leaves), F.lit(0))
            less = s["sum"] - F.get(weigh, gone) + F.get(weigh, F.greatest(gone - 1, F.lit(0)))
            now = F.get(s["counts"], enters) - (enters == leaves).cast("int")
            total = less - F.get(weigh, now) + F.get(weigh, now + 1)
            counts = F.transform(s["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))
        return move

    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)) - 1)
    return let(codes, lambda cs: F.aggregate(
        F.sequence(F.lit(0), F.size(cs) - 1), zero, step(cs), lambda s: F.lit(math.log2(window)) - s["least"] / window))


def looks_random(value: Column) -> Column:
    """Whether a string that is not on the allow-list is as random as its narrowest character class allows."""
    allowed = F.forall(F.split(value, SEPARATORS), lambda part: part.rlike(PLAIN_PART))
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(f"^(?:{pattern})$")
    random = F.lit(False)
    for alphabet, bits in reversed(CLASSES.values()):
        only = F.translate(value, alphabet, "") == ""
        random = F.when(only, highest_entropy(value, alphabet) >= bits).otherwise(random)
    return F.when(allowed, F.lit(False)).otherwise(random)


def find_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with ``known`` and ``secrets``, arrays of places in its whole text.

    ``known`` has the matches of the patterns, ``secrets`` those and the random
    strings outside them (kind ``entropy``), both by start and then kind. Places
    are characters, the end exclusive. Null and empty texts have none; equal
    rows get equal results; input columns named like added ones are replaced.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*[matches(body, p, kind, i, group, least) for i, (kind, (p, group, least)) in enumerate(KNOWN.items())])
    found = docs.select(packed(docs, ("known", "secrets"), keep), F.col(text).alias("text"))

    def added(known: Column) -> Column:
        candidates = matches(body, CANDIDATE, "entropy", len(KNOWN))
        free = F.filter(candidates, lambda c: ~F.exists(known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        return F.filter(free, lambda c: looks_random(c["value"]))

    both = let(known, lambda k: F.struct(F.sort_array(k).alias("known"), F.sort_array(F.concat(k, added(k))).alias("secrets")))
    return found.select("row", both.alias("found")).select("row.*", "found.*")


def listed(spans: Column) -> Column:
    """Places as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
