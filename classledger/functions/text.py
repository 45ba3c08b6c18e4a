"""String column functions: cleaning, normalising and parsing names and codes.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the \s class also matches NBSP and other Unicode spaces,
# which is what a Python ``str.strip()`` removes.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"
_ALL_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c, unicode_spaces: bool = True) -> Column:
    """Strip, and turn blank text into NULL.

    ``unicode_spaces=False`` trims ASCII spaces only, like SQL ``TRIM``.
    """
    s = strip(c) if unicode_spaces else F.trim(_col(c))
    return F.nullif(s, F.lit(""))


def collapse_spaces(c) -> Column:
    """Strip and collapse inner runs of whitespace to one space."""
    return F.regexp_replace(strip(c), _ANY_SPACE, " ")


def norm_email(c) -> Column:
    """Stripped, lower-cased e-mail; blank becomes NULL."""
    return F.nullif(F.lower(strip(c)), F.lit(""))


def norm_name(c) -> Column:
    """Stripped name with whitespace collapsed; blank becomes NULL."""
    return F.nullif(collapse_spaces(c), F.lit(""))


def norm_key(c) -> Column:
    """Lower-cased, collapsed text used as a join key; NULL becomes ''."""
    return F.coalesce(F.lower(collapse_spaces(c)), F.lit(""))


def is_all_digits(c) -> Column:
    return _col(c).rlike(_ALL_DIGITS)


def digits_to_int(c) -> Column:
    """Cast text made only of ASCII digits to BIGINT; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ALL_DIGITS), c.try_cast("bigint"))


def norm_cohort(c) -> Column:
    """Stripped cohort text with a spreadsheet float suffix removed ('6.0' -> '6')."""
    return F.regexp_replace(strip(c), r"^(\d+)\.0$", "$1")


def programme_code(c) -> Column:
    """Map free-text programme names to a programme code; the first rule that matches wins."""
    s = F.lower(_col(c))
    return (
        F.when(s.startswith("ib") | s.contains("baccalaureate"), F.lit("IB"))
        .when(s.startswith("ipc") | s.contains("primary curriculum"), F.lit("IPC"))
        .when(s.contains("pearson"), F.lit("PEARSON"))
        .when(s.contains("state") | s.contains("national"), F.lit("STATE"))
    )


# "Surname I." with ASCII letters, hyphen and apostrophe in the surname, optional dot.
SHORT_NAME_PATTERN = r"^([A-Za-z\-']+)\s+([A-Za-z])\.?$"


def short_name_parts(c, pattern: str = SHORT_NAME_PATTERN) -> tuple[Column, Column]:
    """Split a "Surname I." short name into (lower surname, upper initial); NULLs if it does not parse."""
    s = strip(c)
    ok = s.rlike(pattern)
    surname = F.when(ok, F.lower(F.regexp_extract(s, pattern, 1)))
    initial = F.when(ok, F.upper(F.regexp_extract(s, pattern, 2)))
    return surname, initial


def name_tokens(c) -> Column:
    """Whitespace-separated tokens of a stripped name (empty array for blank)."""
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, _ANY_SPACE))


def first_name(c) -> Column:
    """Second token of "Surname First", else the first token, else ''."""
    t = name_tokens(c)
    return F.coalesce(F.get(t, 1), F.get(t, 0), F.lit(""))


def safe_file_name(c) -> Column:
    """File-name text with '/' replaced by '-'."""
    return F.translate(_col(c), "/", "-")
