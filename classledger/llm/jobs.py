"""Jobs over a corpus folder: each takes a session and the folder and returns a table.

The folder holds one Parquet dataset per table: ``documents`` (``doc_id``,
``text``, ``source``), ``benchmark`` (``item_id``, ``text``), ``pages``
(``page_id``, ``url``), ``labels`` (``doc_id``, ``quality``, ``toxic``; for the
page or document of that id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classledger.llm.benchmark_leaks import find_leaks
from classledger.llm.boilerplate import remove_shared_lines
from classledger.llm.filter_audit import audit_filters
from classledger.llm.minhash import minhash_duplicates
from classledger.llm.mixing import mix
from classledger.llm.passages import repeated_passages
from classledger.llm.quality import apply_quality_rules
from classledger.llm.secret_scan import find_secrets, listed
from classledger.llm.set_join import near_duplicates
from classledger.llm.surrogates import replace_personal_data
from classledger.llm.target_sampling import resample
from classledger.llm.url_rules import judge_urls

# Set this to a secret of your own: who knows it can test guesses of replaced values.
SURROGATE_KEY = "classledger.surrogates.key"

URL_EXCEPTIONS = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced (``doc_id``, ``text``, ``n_replaced``)."""
    key = spark.conf.get(SURROGATE_KEY, "not secret")
    return replace_personal_data(table(spark, root, "documents"), key, keep=["doc_id", "text"])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return repeated_passages(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path and verdict by hand-kept and mined URL rules."""
    return judge_urls(table(spark, root, "pages"), table(spark, root, "labels"), URL_EXCEPTIONS, keep=["page_id"])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix(table(spark, root, "documents"), keep=["doc_id"])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known form, a digest of their places, and all places."""
    found = find_secrets(table(spark, root, "documents"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates: 3-word shingles, Jaccard similarity of 0.9 or more."""
    found = near_duplicates(table(spark, root, "documents"), 3, (90, 100), keep=["doc_id"])
    return found.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    measured = apply_quality_rules(table(spark, root, "documents"), keep=["doc_id"])
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                           "n_lines", "n_capitals")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sources share (``doc_id``, ``text``, ``n_removed``)."""
    return remove_shared_lines(table(spark, root, "documents"), keep=["doc_id", "text"])


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document, with the number of words they cover."""
    found = find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_minhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates by MinHash: 5-word shingles, Jaccard similarity of 0.85 or more."""
    return minhash_duplicates(table(spark, root, "documents"), 5, (85, 100), keep=["doc_id"])


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order they could run in, by language."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with the rank of the twentieth of them drawn for its likeness to the benchmark."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
