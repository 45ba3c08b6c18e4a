"""Quality rules whose strictness depends on the host.

Every document is measured against a few rules. How often a host's documents
fail a rule is shrunk towards the average of all hosts by a beta prior fitted
to them, so a host with three documents is not judged on those alone. A host
whose shrunk rate for a rule is too high loses trust for that rule, and its
documents that fail the rule are rejected. Documents that fail no rule stay,
whatever their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import BLANKS, WORD, let, packed, stage

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words in a window that counts as repeated when it comes twice

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# Each rule is failed when its condition holds.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "repeated_words": "n_repeat_words > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "n_capitals > 0.4 * word_chars",
}
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the same array.

    Windows are compared by 64-bit hashes. Only texts with a repeated hash go on
    to sort them with their places; each repeated window then adds the words up
    to the next one, at most ``window``.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))),
            F.lit(0), lambda total, x: total + x))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """Struct of the measures of one whole text; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(rf"[^{BLANKS}]"))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(body, rf"[{BLANKS}]++", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace(body, "[^A-Z]++", "")).cast("long").alias("n_capitals"),
    ))


def distrusted_hosts(measured: DataFrame, host: str = "source", max_rate: float = 0.05) -> DataFrame:
    """Hosts that lost trust: ``host`` and, per rule, whether its failure rate is surely above ``max_rate``.

    The prior of a rule has the mean of the hosts' rates and their variance
    less what chance adds to the rates of small hosts; if nothing is left, every
    host gets the common rate. A host is distrusted when its shrunk rate lies a
    standard deviation above ``max_rate``. Only hosts distrusted for at least one
    rule are returned.
    """
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n"), *fails)
    moments = hosts.agg(F.avg(1 / F.col("n")).alias("chance"), *[x for r in RULES for x in (
        (F.sum(r) / F.sum("n")).alias(f"{r}_mean"), F.coalesce(F.var_samp(F.col(r) / F.col("n")), F.lit(0.0)).alias(f"{r}_var"))])
    judged = hosts.join(F.broadcast(moments))  # one row
    verdicts = []
    for r in RULES:
        mean, noise = F.col(f"{r}_mean"), F.col("chance")
        var = F.when(noise < 1, (F.col(f"{r}_var") - mean * (1 - mean) * noise) / (1 - noise)).otherwise(0.0)
        strength = F.greatest(mean * (1 - mean) / F.greatest(var, F.lit(1e-9)) - 1, F.lit(1.0))
        rate = (F.col(r) + mean * strength) / (F.col("n") + strength)
        deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
        verdicts.append((rate - deviation > max_rate).alias(f"distrusts_{r}"))
    return judged.select("host", *verdicts).filter(" or ".join(f"distrusts_{r}" for r in RULES))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.05,
                        keep: list[str] | None = None, store: bool = True) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    repeated windows. ``kept`` is false for those and for documents that fail a
    rule for which their host is distrusted. ``keep`` names the input columns to
    return. The measures serve twice, for the hosts and for the documents; with
    ``store`` they are written in between together with the returned columns,
    without it they are taken again, which spares the disk a copy of the texts.
    Null and blank texts have no words and fail; a null host is a host of its
    own; equal rows get equal verdicts; an empty table gives an empty one.
    """
    row = packed(docs, (*MEASURES, "base_failed", "kept"), keep)
    found = docs.select(row, F.col(host).alias("of"), measures(F.col(text)).alias("found"))
    measured = found.select("row", "of", "found.*")
    if store:
        measured = stage(measured, "quality")
    failed = F.lit(False)
    for name, rule in RULES.items():
        failed = failed | (F.expr(rule) & F.coalesce(F.col(f"distrusts_{name}"), F.lit(False)))
    verdicts = stage(distrusted_hosts(measured, "of", max_rate), "distrusted-hosts")
    return measured.join(verdicts, F.col("of").eqNullSafe(F.col("host")), "left").select(
        "row.*", *MEASURES, F.expr(BASE_FAILED).alias("base_failed"), (~F.expr(BASE_FAILED) & ~failed).alias("kept"))
