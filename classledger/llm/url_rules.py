"""Filtering URLs by rules mined from labelled pages, with hand-kept exceptions.

Labelled URLs become sets of tokens. FP-growth finds the token combinations
that go with bad pages; rules with enough support and confidence block every
URL that has all their tokens. A rule is filed under its rarest token, so a URL
is compared only with rules that may fit it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import packed, stage

BAD = "label=bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: the host and the domains above it (not the last label alone), path words with digits as ``0``, query keys, scheme, fragment."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(1))), lambda _, i: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    words = F.regexp_extract_all(F.regexp_replace(path_of(url), "[0-9]+", "0"), F.lit(r"[^/._-]+"), F.lit(0))
    keys = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    other = F.array(F.concat(F.lit("scheme="), F.regexp_extract(url, "^([a-zA-Z]+)://", 1)), F.when(url.contains("#"), F.lit("fragment")))
    every = F.concat(domains, F.transform(words, lambda w: F.concat(F.lit("path="), w)), F.transform(keys, lambda k: F.concat(F.lit("query="), k)), other)
    return F.when(url.isNotNull(), F.array_distinct(F.array_compact(every)))


def mine_rules(labelled: DataFrame, min_support: float, min_rows: int, min_confidence: float) -> DataFrame:
    """Token combinations that go with bad URLs, each with the rarest of its tokens as ``filed_under``.

    ``labelled`` has ``tokens`` and the boolean ``bad``. A combination counts only
    if no part of it is already a rule with at least its confidence. Support is a
    share of the labelled URLs, and ``min_rows`` of them at least.
    """
    support = min(1.0, max(min_support, min_rows / max(1, labelled.count())))
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = stage(model.associationRules.filter(F.col("consequent")[0] == BAD).select(F.sort_array("antecedent").alias("tokens"), "confidence"), "url-rules")
    part = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("of_part"), F.explode("tokens").alias("token"))
    whole = rules.withColumn("token", F.explode("tokens"))
    implied = whole.join(part, "token").filter(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("of_part") >= F.col("confidence")))
    pruned = rules.join(implied.select("tokens").distinct(), "tokens", "left_anti")
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = pruned.withColumn("token", F.explode("tokens")).join(single, "token").groupBy("tokens", "confidence")
    return rarest.agg(F.min_by("token", F.struct("freq", "token")).alias("filed_under"))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest fitting rule, or null.

    A rule such as ``("example.net/en/", "allow")`` fits its host and all hosts
    below it when the path starts with the rule's path.
    """
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def judge_urls(pages: DataFrame, labels: DataFrame, exceptions: Sequence[tuple[str, str]] = (), page_id: str = "page_id",
               url: str = "url", label_id: str = "doc_id", bad: str = "quality = 0 or toxic = 1", min_support: float = 0.002,
               min_rows: int = 20, min_confidence: float = 0.6, keep: Sequence[str] | None = None) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``exceptions`` decide where one fits (``rule`` names it); the mined rules
    decide the rest, and what no rule matches is allowed. Labels with a null in
    ``bad`` are not learned from. A null URL has empty host and path and is
    allowed; equal URLs are judged alike; without labels nothing is mined.
    Input columns named like added ones are replaced.
    """
    row = packed(pages, ("host", "path", "rule", "verdict"), keep)
    known = pages.select(row, F.col(page_id).alias("id"), F.col(url).alias("url"))
    truth = labels.select(F.col(label_id).alias("labelled"), F.expr(bad).alias("bad")).filter("bad is not null")
    labelled = known.filter("url is not null").join(truth, F.col("id") == F.col("labelled"))
    labelled = stage(labelled.select(url_tokens(F.col("url")).alias("tokens"), "bad"), "labelled-urls")
    rules = stage(mine_rules(labelled, min_support, min_rows, min_confidence), "url-rules")

    tokens = known.filter("url is not null").select("url", url_tokens(F.col("url")).alias("own")).withColumn("token", F.explode("own"))
    blocked = tokens.join(rules, F.col("token") == F.col("filed_under")).filter(F.size(F.array_except("tokens", "own")) == 0)
    blocked = blocked.select(F.col("url").alias("blocked")).distinct()
    judged = known.join(blocked, F.col("url") == F.col("blocked"), "left").select(
        "row", "blocked", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), exceptions))
    by_rules = F.when(F.col("blocked").isNotNull(), F.lit("block")).otherwise("allow")
    return judged.select("row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_rules).alias("verdict"))
