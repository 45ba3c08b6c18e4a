"""JSON envelopes of API responses: find the item array and explode it.

Each endpoint puts its items at a known path. Bodies are parsed once into a
VARIANT, so every field read afterwards is a cheap typed lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where each endpoint's item array lives, tried in order; the first present array wins.
ITEM_PATHS = {
    "attendance": ("$.data.items",),
    "marks_current": ("$.data.items",),
    "schedule": ("$.data.items",),
    "subjects": ("$.data", "$.data.items"),
    "work_forms": ("$.data.form_list",),
    "marks_final": ("$.data.marks", "$.data.items"),
}


def item_array(body: Column, endpoint: Column) -> Column:
    """ARRAY<VARIANT> of an envelope's items, NULL when the body holds none."""
    v = F.try_parse_json(body)
    expr = None
    for ep, paths in ITEM_PATHS.items():
        arr = F.coalesce(*[F.try_variant_get(v, p, "array<variant>") for p in paths]) if len(paths) > 1 else F.try_variant_get(v, paths[0], "array<variant>")
        expr = F.when(endpoint == ep, arr) if expr is None else expr.when(endpoint == ep, arr)
    return expr


def explode_items(payloads: DataFrame, keep: tuple = ("endpoint", "fetch_day", "fetched_at", "department")) -> DataFrame:
    """One row per returned item with its 0-based array position ``pos`` and the item as VARIANT ``item``.

    A body with no array, an empty array or an error object gives no rows.
    """
    arr = item_array(F.col("body"), F.col("endpoint"))
    return payloads.select(*keep, F.posexplode(arr).alias("pos", "item"))


def field(item: str | Column, name: str, type_: str) -> Column:
    """Typed field of a VARIANT item; a missing field or a value that does not cast is NULL."""
    item = F.col(item) if isinstance(item, str) else item
    return F.try_variant_get(item, f"$.{name}", type_)


def is_integer_field(item: str | Column, name: str) -> Column:
    """True when the field is a JSON integer (not a string of digits)."""
    item = F.col(item) if isinstance(item, str) else item
    v = F.try_variant_get(item, f"$.{name}", "variant")
    return F.schema_of_variant(v) == F.lit("BIGINT")


def item_json(item: str | Column) -> Column:
    """The item as compact JSON text with keys sorted."""
    item = F.col(item) if isinstance(item, str) else item
    return F.to_json(item)
