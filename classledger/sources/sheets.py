"""Spreadsheet rows: header resolution and field extraction.

Workbook files arrive as rows of cell strings with a 1-based ``row_no``; row 1
is the header. Header spellings vary by file, so each file's header row is
matched against a list of aliases per canonical field. The resolved map is a
few entries per file and is joined back to the data rows, so any number of
files is handled in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from classledger.sources.tables import literal_table

# Canonical fields per workbook and their accepted header spellings (already
# normalised), in priority order: the first alias present in a file wins.
HEADER_ALIASES = {
    "students": {
        "id": ["id"],
        "last_name": ["last name", "surname", "фамилия"],
        "first_name": ["first name", "имя"],
        "gender": ["gender", "sex", "пол"],
        "dob": ["date of birth", "дата рождения"],
        "email": ["email", "эл почта"],
        "cohort": ["cohort", "year group"],
        "class_name": ["class", "класс"],
        "program": ["program", "programme"],
    },
    "staff": {
        "id": ["id"],
        "staff_name": ["staff", "full name", "сотрудник"],
        "email": ["email"],
        "gender": ["gender"],
        "department": ["department", "кафедра"],
        "position": ["position", "job title", "должность"],
    },
    "parents": {
        "id": ["id"],
        "parent": ["parent", "родитель"],
        "student": ["student", "ученик"],
        "grade": ["grade", "class", "класс"],
        "email": ["email"],
    },
    "classes": {
        "title": ["title", "class"],
        "cohort": ["cohort", "grade"],
        "staff_member": ["staff member", "homeroom teacher"],
        "students_count": ["number of students", "students"],
    },
}

# Fields a file may lack; every other field is required.
OPTIONAL_FIELDS = {"program", "gender", "department", "position"}

_DASHES = "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"


def normalise_header(c: Column) -> Column:
    """NBSP to space, Unicode dashes to '-', strip, lower, delete . _ / -, collapse spaces."""
    s = F.regexp_replace(c, "\u00a0", " ")
    s = F.regexp_replace(s, f"[{_DASHES}]+", "-")
    s = F.lower(F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    s = F.regexp_replace(s, r"[._/\-]+", "")
    return F.regexp_replace(s, r"(?U)\s+", " ")


def alias_table(spark: SparkSession, aliases: dict = HEADER_ALIASES) -> DataFrame:
    rows = [
        (wb, fld, alias, rank, fld not in OPTIONAL_FIELDS)
        for wb, fields in aliases.items()
        for fld, names in fields.items()
        for rank, alias in enumerate(names)
    ]
    return literal_table(spark, 
        rows, "workbook string, field string, alias string, alias_rank int, required boolean"
    )


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows equal in (file_name, row_no) are copies; keep one."""
    return sheet_rows.dropDuplicates(["file_name", "row_no"])


def header_map(sheet_rows: DataFrame, aliases: dict = HEADER_ALIASES) -> DataFrame:
    """One row per file and resolved field: (file_name, workbook, field, cell_index, ok).

    Of two equal headers in a file the last one wins. ``ok`` is false for every
    row of a file that lacks a required field.
    """
    spark = sheet_rows.sparkSession
    heads = (
        distinct_rows(sheet_rows)
        .filter(F.col("row_no") == 1)
        .select("file_name", "workbook", F.posexplode("cells").alias("cell_index", "text"))
        .withColumn("alias", normalise_header(F.col("text")))
    )
    al = F.broadcast(alias_table(spark, aliases))
    cand = heads.join(al, ["workbook", "alias"])
    resolved = cand.groupBy("file_name", "workbook", "field").agg(
        F.min_by("cell_index", F.struct(F.col("alias_rank"), -F.col("cell_index"))).alias("cell_index"),
        F.first("required").alias("required"),
    )
    need = (
        alias_table(spark, aliases)
        .filter("required")
        .groupBy("workbook")
        .agg(F.count_distinct("field").alias("n_required"))
    )
    have = resolved.filter("required").groupBy("file_name").agg(F.count("*").alias("n_have"))
    files = heads.select("file_name", "workbook").distinct()
    ok = (
        files.join(F.broadcast(need), "workbook", "left")
        .join(have, "file_name", "left")
        .select("file_name", (F.coalesce("n_have", F.lit(0)) >= F.coalesce("n_required", F.lit(0))).alias("ok"))
    )
    return resolved.join(ok, "file_name").select(
        "file_name", "workbook", "field", F.col("cell_index").cast("int"), "ok"
    )


def missing_required(hmap: DataFrame, workbook: str) -> list[str]:
    """Names of the workbook's files that lack a required field, for the error a loader raises.

    The list has at most one entry per workbook file, so it is read on the driver.
    """
    bad = hmap.filter((F.col("workbook") == workbook) & ~F.col("ok")).select("file_name").distinct()
    return sorted(r.file_name for r in bad.collect())


def sheet_records(sheet_rows: DataFrame, workbook: str, hmap: DataFrame | None = None,
                  aliases: dict = HEADER_ALIASES) -> DataFrame:
    """Data rows (row_no > 1) of one workbook with one raw-text column per canonical field.

    Adds ``blank`` (all cells empty) and keeps ``file_name``, ``row_no`` and ``cells``.
    A field the file lacks is NULL.
    """
    if hmap is None:
        hmap = header_map(sheet_rows, aliases)
    fields = list(aliases[workbook])
    per_file = (
        hmap.filter(F.col("workbook") == workbook)
        .groupBy("file_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "cell_index"))).alias("cols"))
    )
    rows = distinct_rows(sheet_rows).filter((F.col("workbook") == workbook) & (F.col("row_no") > 1))
    joined = rows.join(per_file, "file_name", "left")
    out = [F.col("file_name"), F.col("row_no"), F.col("cells")]
    for f in fields:
        out.append(F.get(F.col("cells"), F.col("cols").getItem(f)).alias(f))
    blank = F.forall(
        F.col("cells"), lambda x: F.regexp_replace(F.coalesce(x, F.lit("")), r"(?U)\s+", "") == ""
    )
    out.append(blank.alias("blank"))
    return joined.select(*out)
