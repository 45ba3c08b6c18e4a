"""JSON envelopes exploded by Spark against a brute-force explosion with Python's json module."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from classledger.jobs import raw as raw_jobs


def item_array(endpoint, body):
    try:
        doc = json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return []
    data = doc.get("data") if isinstance(doc, dict) else None
    if endpoint == "subjects":
        found = data if isinstance(data, list) else (data.get("items") if isinstance(data, dict) else None)
    elif endpoint == "work_forms":
        found = data.get("form_list") if isinstance(data, dict) else None
    elif endpoint == "marks_final":
        found = None
        if isinstance(data, dict):
            found = data.get("marks") if isinstance(data.get("marks"), list) else data.get("items")
    else:
        found = data.get("items") if isinstance(data, dict) else None
    return found if isinstance(found, list) else []


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False, default=lambda d: str(d.normalize()))


def normalise_numbers(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, int) and not isinstance(value, bool):
        return Decimal(value).normalize()
    if isinstance(value, dict):
        return {k: normalise_numbers(v) for k, v in value.items()}
    if isinstance(value, list):
        return [normalise_numbers(v) for v in value]
    return value


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_api_items_match_python_explosion(spark, request, tables):
    root = request.getfixturevalue(tables)
    payloads = pq.read_table(f"{root}/api_payloads.parquet").to_pylist()
    want = Counter()
    for p in payloads:
        for pos, item in enumerate(item_array(p["endpoint"], p["body"])):
            want[(p["endpoint"], p["fetch_day"], p["department"], pos, canonical(normalise_numbers(item)))] += 1
    got = Counter()
    for r in raw_jobs.api_items(spark, root).collect():
        parsed = json.loads(r.item, parse_float=Decimal)
        if isinstance(parsed, dict):
            assert list(parsed) == sorted(parsed)
        got[(r.endpoint, r.fetch_day, r.department, r.pos, canonical(normalise_numbers(parsed)))] += 1
    assert got == want
