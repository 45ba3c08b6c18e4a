from __future__ import annotations

import hashlib
import random

import pytest

from classledger.llm import boilerplate
from classledger.llm.benchmark_leaks import find_leaks, remove_leaks
from classledger.llm.boilerplate import remove_shared_lines
from classledger.llm.chats import conversation_log, digest_chats, fold, format_chats, parse, render
from tests.llm.corpus import SCHEMA

LOG = "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"


def test_any_text_survives_the_template():
    for text in ("\\### Assistant: </turn> ok", "####", "<</turn>", "\\h\\\\", "", "a\n### user: b</turn>\n"):
        for role in ("assistant", "us:er\n#<", ""):
            formatted, start, end = render(role, text)
            assert list(parse(formatted * 2)) == [(role, text)] * 2
            assert (end > start) == (role == "assistant" and text != "")


def test_events_fold_into_final_messages():
    events = [("message", "assistant", "He"), ("delta", "assistant", "llo"), ("regenerate", "assistant", "By"), ("delta", "assistant", "e"),
              ("message", "user", "x"), ("edit", "user", "y"), ("message", "user", "gone"), ("delete", "user", "")]
    assert list(fold((i, *e) for i, e in enumerate(events))) == [(0, "assistant", "Bye"), (4, "user", "y")]


def test_digests_read_back_what_was_formatted(spark):
    # Conversations made up for the test, with nulls, equal turns and an empty text.
    turns = [(1, 1, "assistant", "### b"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "user", "é"), (2, 0, "user", "é"), (None, 3, "assistant", "")]
    log = conversation_log(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    got = {r.conv_id: r for r in digest_chats(format_chats(log)).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {1: 3, 2: 2, None: 1}
    assert got[1].turns_sha256 == hashlib.sha256("\n\nuser\na\nassistant\n### b\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, hashlib.sha256(b"### b").hexdigest())
    assert digest_chats(format_chats(spark.createDataFrame([], LOG))).count() == 0


def test_benchmark_passages(spark):
    passage = "One two, three FOUR five six seven eight nine ten eleven"
    docs = [(1, f"before {passage}; after", "s", "", 0), (2, passage.rsplit(" ", 2)[0], "s", "", 0), (3, None, "s", "", 0), (4, "", "s", "", 0),
            (5, "x Short! item y", "s", "", 0), (6, f"{passage} {passage}", "s", "", 0)]
    docs = spark.createDataFrame(docs, SCHEMA)
    items = spark.createDataFrame([(10, passage), (9, passage), (7, "short item"), (8, None), (6, "?!")], "item_id bigint, text string")
    for max_words in (1000, 10):  # in one part and in several
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(docs, items, max_words=max_words).collect()}
        assert got == {1: (13, 11, ["10", "9"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 2, ["7"]), 6: (22, 22, ["10", "9"])}
    assert {r.doc_id for r in remove_leaks(docs, items).collect()} == {2, 3, 4}
    cut = remove_leaks(docs, items, whole=False)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()}[1] == "before ; after"


def test_lines_of_many_sites_go_and_copies_stay(spark):
    rows = [(i, f"own line number {i} of this page\n All rights reserved \nmore {i} text", f"s{i}", "", 0) for i in range(12)]
    rows += [(100 + i, "a copied page\nwith two lines", f"s{i}", "", 0) for i in range(12)]
    rows += [(200 + i, f"few {i} sites\nseven sites only", f"s{i}", "", 0) for i in range(7)] + [(300, None, "s", "", 0), (301, "\n", None, "", 0)]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {i: (t, 0) for i, t, *_ in rows}
    want |= {i: (f"own line number {i} of this page\nmore {i} text", 1) for i in range(12)}
    assert got == want


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_shared_lines_equal_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(boilerplate, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    pool = [f"line {i}" for i in range(30)] + ["", " \t"]
    texts = ["\n".join(rng.choice(pool[:rng.choice((4, 32))]) + rng.choice(("", " ")) for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts += [texts[0]] * 20 + ["copied everywhere"] * 20 + [None, "", "line 1\n" * 20_000]
    rows = [(i, t, rng.choice((None, *"abcdefghijk")), "x", 1) for i, t in enumerate(texts)]
    sites = {}
    for text in {t for t in texts if t}:
        # A text counts for one of its sites; which one is the operator's choice, so copies have lines that no such choice decides.
        for line in {x.strip() for x in text.split("\n")} - {""}:
            sites.setdefault(line, []).append({s for _, t, s, *_ in rows if t == text})
    spread = {line for line, of in sites.items() if len({next(iter(s)) for s in of if len(s) == 1}) >= 4}
    unsure = {line for line, of in sites.items() if line not in spread and len(of) >= 4}
    assert spread and not unsure & {"copied everywhere"}
    got = remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=4).collect()
    assert len(got) == len(rows)
    for r in got:
        lines = (texts[r.doc_id] or "").split("\n")
        if unsure.isdisjoint(x.strip() for x in lines):
            left = [x for x in lines if x.strip() not in spread]
            assert (r.text, r.n_removed) == (texts[r.doc_id] if len(left) == len(lines) else "\n".join(left), len(lines) - len(left))


def test_texts_of_one_item_id_with_short_and_long_windows(spark):
    long = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{long} and then some short item", "s", "", 0), (2, f"short item then {long}", "s", "", 0)], SCHEMA)
    for texts in (["short item", long], [long, "short item"]):
        items = spark.createDataFrame([(None, t) for t in texts], "item_id bigint, text string").coalesce(1)
        assert {r.doc_id: r.n_hit for r in find_leaks(docs, items).collect()} == {1: 12, 2: 12}
