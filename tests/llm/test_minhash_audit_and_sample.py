from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from classledger.llm.filter_audit import audit_filters, measure
from classledger.llm.minhash import links, minhash_duplicates, signatures
from classledger.llm.set_join import ngram_set
from classledger.llm.target_sampling import kth_highest, resample
from tests.llm.corpus import SCHEMA, documents, words
from tests.llm.test_sets_and_passages import components


def shingles(text: str | None, n: int) -> set:
    w = (text or "").lower().split()
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def family(seed: int) -> list[tuple]:
    """A text of 150 words and 120 copies, each with up to six words of its own."""
    rng = random.Random(seed)
    base, rows = words(rng, 150), []
    for i in range(120):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(150)] = words(rng, 1)[0] + "z"
        rows.append((1000 + i, " ".join(copy), None, "", 0))
    return rows


@pytest.mark.parametrize("n, num", [(5, 85), (5, 80), (2, 60)])
def test_minhash_groups_equal_all_pairs(spark, monkeypatch, n, num):
    monkeypatch.setattr("classledger.llm.minhash.BLOCK_NGRAMS", 5000)  # the family needs several parts
    rows = documents() + family(3)
    sets = {i: shingles(t, n) for i, t, *_ in rows}
    found = minhash_duplicates(spark.createDataFrame(rows, SCHEMA), n, (num, 100))
    assert found.columns == ["doc_id", "text", "source", "row", "id", "n_shingles", "component_id", "kept"]
    want = {i: (len(sets[i]), c, c == i) for i, c in components(sets, num, 100).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == want


def test_minhash_groups_of_odd_rows(spark):
    rows = [(2, "a b c d e f", "s", "", 0), (1, "A b c d e f", "s", "", 0), (1, "A b c d e f", "s", "", 0),
            (None, "a b c d e f", "s", "", 0), (5, None, "s", "", 0), (4, "", "s", "", 0)]
    got = minhash_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (4, 4, True), (5, 5, True)]
    assert minhash_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_components_estimate_similarity():
    rng = random.Random(2)
    for size, shared in ((8, 4), (60, 45), (3000, 1000), (20_000, 15_000)):
        pairs = []
        for _ in range(20):
            both, a, b = words(rng, shared), words(rng, size - shared), words(rng, size - shared)
            pairs += [ngram_set(" ".join(f"{w}{i}" for i, w in enumerate(both + own)), 1) for own in (a, b)]
        found = signatures(pairs)
        same = np.mean([np.mean(found[i] == found[i + 1]) for i in range(0, len(pairs), 2)])
        true = np.mean([len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for x, y in zip(pairs[::2], pairs[1::2])])
        assert abs(same - true) < 0.03


def test_links_join_a_chain():
    chain = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 40, 2)]
    assert len(list(links(range(20), chain, 80, 100))) == 19
    assert not list(links(range(20), chain, 90, 100))


def test_measures_equal_plain_counts():
    for _, text, *_ in documents() + [(0, "É£ É£ A#b c\v%  日本 \U0001F600x", "", "", 0)]:
        t = text or ""
        w = re.findall(r"[^ \t\n\v\f\r]+", t)
        assert measure(text)[:5] == (len(w), len(re.findall("[A-Z]", t)), len(t), len(re.findall(r"[#$%&*|]", t)), len(set(w)))


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        w = words(rng, rng.choice((0, 50, 99, 100, 130)))
        w = w[:len(w) // 2] * 2 if rng.random() < 0.3 else w
        t = " ".join(w) + rng.choice(("", "", " #", " |"))
        rows.append((i, t.upper() if rng.random() < 0.2 else t, rng.choice(("en", "de", "", None)), "", 0))
    rows += [(300 + i, rows[i * 3][1], "en", "", 0) for i in range(60)] + [(400, None, "xx", "", 0)]
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 400, 2)}
    failed, seen = {}, set()
    for i, t, *_ in rows:
        t = t or ""
        w = t.split()
        failed[i] = {f for f, x in (("A", len(w) < 100), ("B", 100 * len(set(w)) < 80 * len(w)),
                                    ("C", 100 * len(re.findall("[A-Z]", t)) > 10 * len(t)), ("D", re.search(r"[#$%&*|]", t)), ("E", t in seen)) if x}
        seen.add(t)
    want, shapley = {}, Counter()
    parts = {i: lang or "" for i, _, lang, *_ in rows}
    for part in set(parts.values()):
        own = [i for i in parts if parts[i] == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                fails = {i for i in own if f in failed[i]}
                gone = fails & left
                left -= gone
                shapley[part, f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(fails - gone), sum(failed[i] == {f} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    want = {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, failed string, first int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")
    got = audit_filters(docs, marks).collect()
    assert len(got) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in got} == want
    assert audit_filters(docs.limit(0), marks).count() == 0
    assert audit_filters(docs, marks.limit(0)).count() == len(want)


def test_highest_numbers_are_found_exactly(spark):
    rng = random.Random(6)
    for values in ([5], [3] * 40, [rng.randrange(-20, 20) for _ in range(500)], [rng.randrange(-10**12, 10**12) for _ in range(3000)]):
        table = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
        ranked = sorted(values, reverse=True)
        for k in {1, len(values), (len(values) + 1) // 2}:
            want = ranked[k - 1]
            assert kth_highest(table, k) == (want, k - sum(v > want for v in values))


def sample_by_hand(rows, target, min_words):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    corpus, wanted = (Counter(b for t in ts for b in features(t)[1]) for ts in ([r[1] for r in rows], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    out = {}
    for i, text, *_ in rows:
        n, own = features(text)
        weight = sum(math.floor(1000 * math.log(Fraction((wanted[b] + 1) * (s + 10_000), (corpus[b] + 1) * (t + 10_000)))) for b in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i in out if out[i][0] >= min_words), key=lambda i: (-out[i][3], i))
    drawn = order[:len(order) * 5 // 100]
    return {i: (*x[1:], drawn.index(i) + 1 if i in drawn else None) for i, x in out.items()}


def test_resampling_equals_plain_python(spark):
    rng = random.Random(8)
    rows = documents() + [(500 + i, " ".join(words(rng, 30)) + " Ünï, x-1", None, "", 0) for i in range(150)]
    target = [rows[k][1] for k in range(20, 40)] + [None, "?"]
    docs, like = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(docs, like)
    assert found.columns == ["doc_id", "text", "source", "row", "id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r[5:]) for r in found.collect()} == sample_by_hand(rows, target, 20)
    assert resample(docs.limit(0), like).count() == 0
    assert resample(docs, like.limit(0)).count() == len(rows)


def test_resampling_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(7, text, "", "", 0)] * 30 + [(None, text, "", "", 0), (3, None, "", "", 0), (4, "?! -", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = resample(docs, docs, (10, 100)).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert all(r.doc_id == 7 for r in got if r["rank"]) and len(got) == len(rows)
