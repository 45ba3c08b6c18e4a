"""Staff, parents and students kept from one workbook snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classledger.operators.merge import upsert
from classledger.plans import core, raw
from classledger.sources.sheets import header_map

# Kind of person -> the column that identifies them across snapshots.
PERSON_KEYS = {"staff": "email", "parent": "email", "student": "student_id"}


def read_people(sheets: DataFrame, snapshot_day, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Core staff, parents and students after loading one snapshot over the ``stored`` ones.

    Stored ids never change and nobody is removed. Staff and students take the
    snapshot's values, except that a missing sheet id of a staff member keeps the
    old one; parents stay as first loaded.
    """
    stored = stored or {}
    headers = header_map(sheets)
    students = core.students(raw.land_students(sheets, snapshot_day, headers))
    return {
        "staff": core.staff(raw.land_staff(sheets, snapshot_day, headers), stored.get("staff")),
        "parent": core.parents(raw.land_parents(sheets, snapshot_day, headers), stored.get("parent")),
        "student": upsert(stored["student"], students, ["student_id"]) if "student" in stored else students,
    }


def snapshot_keys(sheets: DataFrame, snapshot_day) -> dict[str, DataFrame]:
    """Keys of the people that one snapshot names."""
    headers = header_map(sheets)
    return {
        "staff": raw.land_staff(sheets, snapshot_day, headers).filter(F.col("staff_name").isNotNull()).select(
            F.col("staff_email").alias("email")),
        "parent": raw.land_parents(sheets, snapshot_day, headers).select(F.col("parent_email").alias("email")),
        "student": core.students(raw.land_students(sheets, snapshot_day, headers)).select("student_id"),
    }


def people_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], seen: dict[str, DataFrame]) -> DataFrame:
    """One row per person: who is new, changed, the same, or kept though the last snapshot (``seen``) lacks them."""
    out = None
    for kind, key in PERSON_KEYS.items():
        now, old = after[kind], before[kind]
        values = F.struct(*[F.col(c) for c in now.columns])
        j = (
            now.withColumn("_now", values)
            .join(old.select(key, values.alias("_old")), key, "left")
            .join(seen[kind].distinct().withColumn("_seen", F.lit(True)), key, "left")
        )
        name = F.concat_ws(" ", "last_name", "first_name") if kind == "student" else F.col(f"{kind}_name")
        ext = F.col("external_staff_id") if kind == "staff" else F.lit(None)
        rows = j.select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("person_key"), F.col(f"{kind}_id").cast("bigint").alias("core_id"),
            name.alias("full_name"), ext.cast("bigint").alias("external_id"),
            F.when(F.col("_old").isNull(), "new").when(F.col("_seen").isNull(), "kept")
            .when(F.col("_old").eqNullSafe(F.col("_now")), "same").otherwise("changed").alias("change"))
        out = rows if out is None else out.unionByName(rows)
    return out
