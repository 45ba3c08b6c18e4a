"""Generic operators checked against brute-force Python on small rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from classledger.operators.aggregates import modal_value, ordered_list
from classledger.operators.merge import assign_keys, merge_on_hash, replace_window, upsert
from classledger.operators.ranking import first_per_id, latest_per_key, paginate, pick_best
from classledger.operators.temporal import date_islands, valid_on

D = dt.date


def islands_brute(points, gap):
    out = set()
    by_key = {}
    for k, d in points:
        if d is not None:
            by_key.setdefault(k, set()).add(d)
    for k, days in by_key.items():
        days = sorted(days)
        start = prev = days[0]
        for d in days[1:]:
            if (d - prev).days > gap:
                out.add((k, start, prev))
                start = d
            prev = d
        out.add((k, start, prev))
    return out


def test_date_islands_matches_brute_force(spark):
    rnd = random.Random(7)
    base = D(2025, 9, 1)
    pts = [(rnd.randint(1, 6), base + dt.timedelta(days=rnd.randint(0, 120))) for _ in range(400)]
    pts += [(1, base), (1, base), (7, None)]  # repeated point and a NULL date
    df = spark.createDataFrame(pts, "k int, d date")
    got = {(r.k, r.valid_from, r.valid_to) for r in date_islands(df, ["k"], "d", 14).collect()}
    assert got == islands_brute(pts, 14)


def test_date_islands_gap_is_exclusive(spark):
    df = spark.createDataFrame([(1, D(2025, 9, 1)), (1, D(2025, 9, 15)), (1, D(2025, 9, 30))], "k int, d date")
    got = sorted((r.valid_from, r.valid_to) for r in date_islands(df, ["k"], "d", 14).collect())
    # 14 days apart stays one island; 15 days apart opens a new one.
    assert got == [(D(2025, 9, 1), D(2025, 9, 15)), (D(2025, 9, 30), D(2025, 9, 30))]


def test_valid_on_inclusive_and_open_ended(spark):
    facts = spark.createDataFrame([(1, D(2025, 9, 1)), (1, D(2025, 9, 10)), (1, D(2025, 12, 1)), (2, D(2025, 9, 5))],
                                  "g int, d date")
    iv = spark.createDataFrame([(1, 10, D(2025, 9, 1), D(2025, 9, 10)), (1, 11, D(2025, 11, 1), None),
                                (2, 12, D(2025, 9, 6), None)], "g int, s int, valid_from date, valid_to date")
    got = sorted((r.g, r.d, r.s) for r in valid_on(facts, iv, "g", "d").collect())
    assert got == [(1, D(2025, 9, 1), 10), (1, D(2025, 9, 10), 10), (1, D(2025, 12, 1), 11)]


def test_modal_value_ties_and_nulls(spark):
    rows = [(1, "IB"), (1, "STATE"), (1, None), (1, None), (2, "STATE"), (2, "IB"), (3, None)]
    df = spark.createDataFrame(rows, "g int, p string")
    ignore = {r.g: r.p for r in modal_value(df, ["g"], "p", count_nulls=False).collect()}
    assert ignore == {1: "IB", 2: "IB"}  # ties go to the smallest; a group of only NULLs is absent
    counted = {r.g: r.p for r in modal_value(df, ["g"], "p", count_nulls=True).collect()}
    assert counted == {1: None, 2: "IB", 3: None}


def test_pick_best_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 5, "b"), (1, 5, "c"), (2, 1, "d")], "k int, v int, t string")
    best = {r.k: r.t for r in pick_best(df, ["k"], [F.col("v").desc(), F.col("t")]).collect()}
    assert best == {1: "b", 2: "d"}
    latest = sorted(r.t for r in latest_per_key(df, ["k"], "v").collect())
    assert latest == ["b", "c", "d"]


def test_ordered_list_is_exact(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 1, "z")]
    df = spark.createDataFrame(rows, "g int, o int, t string").repartition(3)
    got = {r.g: r.items for r in ordered_list(df, ["g"], ["o"], F.col("t"), "items").collect()}
    assert got == {1: ["a", "b", "c"], 2: ["z"]}


def test_merge_on_hash_keeps_lineage_of_unchanged_rows(spark):
    target = spark.createDataFrame([(1, "x", "h1", D(2025, 9, 1)), (2, "y", "h2", D(2025, 9, 1))],
                                   "id int, v string, source_hash string, src_day date")
    source = spark.createDataFrame([(1, "x", "h1", D(2025, 9, 2)), (2, "Y", "h9", D(2025, 9, 2)),
                                    (3, "z", "h3", D(2025, 9, 2))],
                                   "id int, v string, source_hash string, src_day date")
    got = {r.id: (r.v, r.src_day) for r in merge_on_hash(target, source, ["id"]).collect()}
    assert got == {1: ("x", D(2025, 9, 1)), 2: ("Y", D(2025, 9, 2)), 3: ("z", D(2025, 9, 2))}


def test_upsert_and_replace_window(spark):
    target = spark.createDataFrame([(1, D(2025, 9, 1), "a"), (2, D(2025, 9, 5), "b"), (3, None, "n")],
                                   "id int, d date, v string")
    source = spark.createDataFrame([(2, D(2025, 9, 5), "B"), (4, D(2025, 9, 6), "c")], "id int, d date, v string")
    up = {r.id: r.v for r in upsert(target, source, ["id"]).collect()}
    assert up == {1: "a", 2: "B", 3: "n", 4: "c"}
    rep = {r.id: r.v for r in replace_window(target, source, "d", D(2025, 9, 4), D(2025, 9, 30)).collect()}
    assert rep == {1: "a", 2: "B", 3: "n", 4: "c"}
    emptied = replace_window(target, source.limit(0), "d", D(2025, 9, 1), D(2025, 9, 30)).collect()
    assert sorted(r.id for r in emptied) == [3]


def test_assign_keys_keeps_existing_ids_and_numbers_new_keys_in_order(spark):
    existing = spark.createDataFrame([(5, "math")], "id bigint, name string")
    names = ["physics", "art", "math", "biology"] + [f"n{i:03d}" for i in range(50)]
    src = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    got = {r.name: r.id for r in assign_keys(existing, src, "name", "id").collect()}
    expect_new = sorted(set(names) - {"math"})
    assert got["math"] == 5
    assert [got[n] for n in expect_new] == list(range(6, 6 + len(expect_new)))


def overlap_brute(rows):
    far = D(9999, 12, 31)
    out = set()
    ivs = sorted(set(rows), key=lambda r: (r[0], r[1], r[2] or far))
    for i, a in enumerate(ivs):
        for b in ivs[i + 1:]:
            if a[0] == b[0] and b[1] <= (a[2] or far) and a[1] <= (b[2] or far):
                out.add((a[0], a[1], a[2], b[1], b[2]))
    return out


def test_paginate_pages_and_empty_owner(spark):
    rows = spark.createDataFrame([("t1", i) for i in range(65)], "owner string, n int")
    owners = spark.createDataFrame([("t1",), ("t2",)], "owner string")
    pages = paginate(rows, owners, ["owner"], [F.col("n")], 30).collect()
    t1 = [r for r in pages if r.owner == "t1"]
    assert {r.page_count for r in t1} == {3}
    assert max(r.page_no for r in t1) == 3 and sorted(r.slot for r in t1 if r.page_no == 3) == list(range(1, 6))
    t2 = [r for r in pages if r.owner == "t2"]
    assert len(t2) == 1 and t2[0].rn is None and t2[0].page_no == 1 and t2[0].page_count == 1


def test_assign_keys_loses_no_key_of_a_large_table(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        names = spark.range(200_000).select(F.format_string("k%07d", F.col("id") * 7919 % 200_003).alias("name"), F.col("id").alias("other"))
        none = spark.createDataFrame([], "id bigint, name string, other bigint")
        got = assign_keys(none, names, "name", "id").select("name", "id").toPandas().sort_values("name")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got.id.tolist() == list(range(1, 200_001))


def test_first_per_id_sorts_only_rows_dealt_out_by_id(spark):
    rows = spark.createDataFrame([(1, 7, 2), (1, 7, 1), (2, 7, 3), (1, None, 0)], "day int, id int, pos int")
    found = first_per_id(rows, ["day"], "id", [F.col("pos")])
    assert sorted(map(tuple, found.collect())) == [(1, 7, 1), (2, 7, 3)]
    plan = first_per_id(rows, ["day"], "id", [F.col("pos")])._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]
