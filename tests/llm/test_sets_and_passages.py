from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from classledger.llm.components import connected_components
from classledger.llm.set_join import first_of_each, near_duplicates
from tests.llm.corpus import SCHEMA, documents, words


def components(sets: dict, num: int, den: int) -> dict:
    of = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and den * len(x & y) >= num * len(x | y) and of[a] != of[b]:
            old, new = max(of[a], of[b]), min(of[a], of[b])
            of = {i: new if c == old else c for i, c in of.items()}
    return of


@pytest.mark.parametrize("n, num", [(3, 90), (5, 80), (1, 50)])
def test_join_equals_all_pairs(spark, n, num):
    rows = documents()
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), n, (num, 100))
    assert found.columns == ["doc_id", "text", "source", "row", "id", "component_id", "n_shingles"]
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in found.collect()}
    assert got == {i: (c, len(sets[i])) for i, c in components(sets, num, 100).items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "s", "", 0), (2, "a b c d e f", "s", "", 0), (2, "a b c d e f", "s", "", 0),
            (None, "a b c d e f", "s", "", 0), (5, None, "s", "", 0)]
    found = first_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found.collect()) == [(False, 2), (False, 5), (True, 0)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
