"""Numeric, code and JSON column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classledger.config import NON_GRADE_LABELS, VALID_STATUS_CODES
from classledger.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c) -> Column:
    """Only 1 is true; 0 and NULL are false."""
    return _col(c).eqNullSafe(F.lit(1))


def status_code(c) -> Column:
    """Attendance status if it is a known code, else 0 (NULL too)."""
    c = _col(c)
    return F.when(c.isin(*VALID_STATUS_CODES), c).otherwise(F.lit(0)).cast("smallint")


def weight_pct(c) -> Column:
    """Percent weight rounded half away from zero and clamped to 0..100; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(F.round(c, 0), F.lit(0)), F.lit(100)).cast("int"))


def lenient_int(c) -> Column:
    """Numeric text truncated to an integer ('18.0' -> 18); junk is NULL."""
    d = strip(c).try_cast("double")
    return F.when(~F.isnan(d), d.try_cast("int"))


def percent(n, d, scale: int = 1) -> Column:
    """100 * n / d rounded half up to ``scale`` decimals, 0 when d is 0 or NULL."""
    n, d = _col(n), _col(d)
    q = F.round(n.cast("decimal(20,0)") * F.lit(100) / d.cast("decimal(20,0)"), scale)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0)).otherwise(q).cast(f"decimal({4 + scale},{scale})")


def assessment_label(scheme, value, labels: dict = NON_GRADE_LABELS) -> Column:
    """Text of a mark: a label under a non-grade scheme, else the value with two decimals."""
    scheme, value = _col(scheme), _col(value)
    idx = F.round(F.coalesce(value, F.lit(0)), 0).cast("int")
    expr = None
    for name, words in labels.items():
        arr = F.array(*[F.lit(w) for w in words])
        pick = F.when(idx.between(1, len(words)), F.element_at(arr, idx))
        expr = F.when(scheme == name, pick) if expr is None else expr.when(scheme == name, pick)
    as_text = value.cast("decimal(20,2)").cast("string")
    return expr.otherwise(as_text)


def row_json(*cols: str) -> Column:
    """A row as a JSON object, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def payload_hash(json_col) -> Column:
    """SHA-256 hex of a JSON payload."""
    return F.sha2(_col(json_col), 256)


def record_hash(*cols: str) -> Column:
    """SHA-256 over the named columns, NULLs kept, used to detect changed records."""
    return payload_hash(row_json(*cols))
