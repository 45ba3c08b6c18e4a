from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from classledger.llm.mixing import key_range, mix, source_targets
from classledger.llm.quality import apply_quality_rules
from classledger.llm.secret_scan import find_secrets, highest_entropy, listed
from classledger.llm.surrogates import replace_personal_data
from classledger.llm.url_rules import judge_urls, mine_rules
from tests.llm.corpus import SCHEMA, documents


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 300}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), 1.5, (3, 1, 2), 2.0).collect()}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > 2 * sizes[s]}
        if not full:
            want |= {s: unit * weights[s] for s in open_}
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(want[s] for s in full)
        open_ -= full
    assert all(math.isclose(got[s], want[s]) for s in sizes)


def test_mix_reaches_its_targets_and_repeats(spark):
    # Texts of capitals only have the lowest quality; one row comes many times.
    capitals = [(2000 + i, f"ONLY CAPITALS {i} HERE", "capitals", "", 0) for i in range(300)] + [(3000, "the same row", "equal", "", 0)] * 50
    docs = spark.createDataFrame(documents() + capitals, SCHEMA)
    rows = mix(docs).collect()
    assert sorted(rows, key=str) == sorted(mix(docs.repartition(7)).collect(), key=str) and len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
    assert mix(docs.limit(0)).count() == 0


def test_quality_measures_equal_plain_counts(spark):
    rows = documents() + [(900, "a b c d e f\na b c d e f\n\n% $x", None, "", 0)]
    for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        text = r.text or ""
        w = text.split()
        lines = [x for x in text.split("\n") if x.strip()]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_only_distrusted_hosts_lose_documents(spark):
    clean, noisy = "plain words that say something useful here and now again today", "% $ # & * | < > %% $$ words"
    rows = [(i, noisy if i % 2 else clean, "bad", "", 0) for i in range(200)] + [(1000 + i, noisy if i == 0 else clean, "good", "", 0) for i in range(200)]
    kept = {r.doc_id for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {i for i in range(0, 200, 2)} | {1000 + i for i in range(200)}


def test_no_key_range_holds_most_of_a_source(spark):
    chance = (F.col("id") + 0.5) / 100_000
    for quality in (0.05, 1.0):
        ranges = spark.range(100_000).select(key_range(-F.log(chance) / quality).alias("r")).groupBy("r").count()
        assert ranges.agg(F.max("count")).first()[0] < 500


def test_few_failures_cost_no_host_its_trust(spark):
    clean, noisy = "plain words that say something useful here and now again today", "% $ # & * | < > %% $$ words"
    alone = [(i, noisy if i == 0 else clean, f"h{i % 100}", "", 0) for i in range(1000)]
    beside_bad_hosts = alone + [(1000 + i, noisy, f"bad{i % 10}", "", 0) for i in range(500)]
    for rows in (alone, beside_bad_hosts):
        kept = {r.doc_id for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
        assert kept == set(range(1000))


def test_paths_and_file_names_are_no_secrets(spark):
    # The keys are made up for the test.
    plain = ["blog/2019/quick-start-guide-for-python", "how-to-build-a-house-in-2024", "images/uploads/IMG_20230401_holiday-photo", "a-1/" * 20_000]
    keys = ["q7Zx0LmT4vRb9KpW2sYd8NcF", "x7f-93kq_2mz8-r4tw1-9bvc5", "9F86D081884C7D659A2FEAA0C55AD015"]
    rows = [(i, t, None, "", 0) for i, t in enumerate(plain + keys)]
    found = {r.doc_id: len(r.secrets) for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: int(i >= len(plain)) for i in range(len(rows))}


def test_secrets_and_their_places(spark):
    # All credentials here are made up for the test.
    random, hexes = "q7Zx0LmT4vRb9KpW2sYd8NcF", "0123456789abcdef01234567"
    texts = [f"é Password = 'hunter22' {random}", f"token=abc api-key secret:xü {hexes} AKIA{'Q' * 16}", None, "",
             "averyveryveryveryverylongword 12345678901234567890123", "password=token: abcdefgh"]
    rows = [(i, t, None, "", 0) for i, t in enumerate(texts)]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", listed(F.col("known")), listed(F.col("secrets")))
    got = {r[0]: (r[1], r[2]) for r in found.collect()}
    assert got[0] == ("assign:2:22", "assign:2:22,entropy:24:48")
    assert got[1][0] == "hex:28:52,access:53:73"
    assert got[2] == got[3] == got[4] == got[5] == ("", "")


def test_entropy_equals_direct_computation(spark):
    value, alphabet = "aabbccddeeffaabc01234567899999999999", "0123456789abcdef"
    got = spark.range(1).select(highest_entropy(F.lit(value), alphabet, 20)).first()[0]
    windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
    assert math.isclose(got, max(-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows), abs_tol=1e-9)


def test_surrogates_keep_identity_and_format(spark):
    # People and numbers are made up for the test.
    a = "Mrs. Anna Smith, anna.s1@mail.example.com, +1 (269) 555-3978, 4073336776008254, 10.20.30.40"
    rows = [(1, a, None, "", 0), (2, f"again {a}!", None, "", 0), (3, None, None, "", 0), (4, "year 2024, v1.2.3", None, "", 0),
            (5, "г-жа Анна Петрова", None, "", 0)] + [(10 + i, f"10.0.{i // 200}.{i % 200}", None, "", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert got[2] == f"again {got[1]}!" and got[3] is None and got[4] == rows[3][1]
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]{4}, [a-z]{4}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}, \d{16}, [\d.]+", got[1])
    assert re.fullmatch(r"г-жа [А-Я][а-я]+ [А-Я][а-я]{6}", got[5])
    ips = {got[10 + i] for i in range(600)}
    assert len(ips) == 600 and not ips & {t for _, t, *_ in rows}


def test_one_person_keeps_one_surrogate(spark):
    # People and numbers are made up for the test.
    texts = ["Mrs. Anna Smith met Mrs. Smith. Anna Smith left.", "Mr Smith called 269-555-3978.", "Dr Ivan Petrov", "Sr Software Engineer",
             "ISBN 9780306406157, card 4111111111111111", "κυρία Ελένη Παππά", "dijo el Sr. García", "Mr. Tom Smith"]
    docs = spark.createDataFrame([(i, t, None, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    given, surname = re.fullmatch(r"Mrs\. ([A-Z][a-z]+) ([A-Z][a-z]{4}) met Mrs\. \2\. \1 \2 left\.", got[0]).groups()
    assert given != "Anna" and given.endswith("a") and surname != "Smith"
    assert re.fullmatch(rf"Mr {surname} called \d{{3}}-\d{{3}}-\d{{4}}\.", got[1]) and "3978" not in got[1]
    assert re.fullmatch(r"Dr [A-Z][a-z]+(o|us) [A-Z][a-z]{5}", got[2]) and "Petrov" not in got[2]
    assert got[3] == texts[3]
    card = re.fullmatch(r"ISBN 9780306406157, card (\d{16})", got[4])[1]
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert card != "4111111111111111" and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    assert re.fullmatch("κυρία [Α-Ω][α-ωί]+α [Α-Ω][α-ω]{4}", got[5]) and "Ελένη" not in got[5]
    assert got[6].startswith("dijo el Sr. ") and "García" not in got[6]
    assert re.fullmatch(rf"Mr\. [A-Z][a-z]+(o|us) {surname}", got[7])


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?y", "https://example.com/de/1#t", "http://sub.org/fr/", "ftp://other.io", None, "no scheme", "http://x.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labels, rules).collect()}
    assert got == {0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("example.com", "/de/1", "example.com/de/", "block"),
                   2: ("sub.org", "/fr/", "org/fr/", "allow"), 3: ("other.io", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("x.net", "/a", "net/", "block")}


def test_mined_rules_block_their_token_combination(spark):
    pages = [(i, f"http://h{i % 7}.example/{'ads' if i % 2 else 'news'}/{'win' if i % 4 > 1 else 'day'}/{i}") for i in range(400)]
    labels = [(i, 0 if i % 4 == 3 else 1, 0) for i in range(300)]
    found = judge_urls(spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(labels, "doc_id int, quality int, toxic int"), min_confidence=0.9)
    assert {r.page_id for r in found.filter("verdict = 'block'").collect()} == {i for i in range(400) if i % 4 == 3}


def test_upper_case_keys_are_secrets(spark):
    # All keys here are made up for the test.
    rng = random.Random(3)
    alphabets = {"hex": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"}
    rows = [(i, "key " + "".join(rng.choices(a, k=size)), kind, "", 0)
            for i, (kind, a, size) in enumerate((k, a, n) for k, a in alphabets.items() for n in (20, 32, 40) for _ in range(300))]
    rows.append((-1, "id 3F2504E0-4F89-41D3-9A0C-0305E82C3301", "uuid", "", 0))
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(F.avg((F.size("secrets") > 0).cast("int"))).collect()
    share = dict(map(tuple, found))
    assert share["hex"] > 0.95 and share["base32"] > 0.95 and share["uuid"] == 0


def test_every_name_gets_a_surrogate(spark):
    # The people are made up for the test.
    names = ["Παπαδόπουλος", "Սարգսյան", "Łęćżą", "Їжак"] + [c + v for c in "BCDFGHJKLMNPQRSTVWXYZ" for v in "aeiou"]
    rows = [(i, f"Mr {name}", None, "", 0) for i, name in enumerate(names)]
    got = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "k").collect()}
    assert len(set(got.values())) == len(names) and not set(got.values()) & {t for _, t, *_ in rows}
    assert re.fullmatch("Mr [Α-Ω][α-ω]{11}", got[0]) and re.fullmatch("Mr [Ա-Ֆ][ա-ֆ]{7}", got[1])
    assert not set(got[2][3:]) & set(names[2]) and re.fullmatch("Mr [А-Я][а-я]{3}", got[3])
