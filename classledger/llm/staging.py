"""Intermediate tables and small building blocks shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.session import new_run_dir

# Words are runs of anything but the six ASCII blanks (space, tab, line feed,
# vertical tab, form feed, carriage return).
BLANKS = r"\x20\x09-\x0D"
WORD = rf"[^{BLANKS}]+"

BROADCAST_ROWS = 1_000_000  # a few numbers each, so some tens of MB


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the session's shared folder and read it back.

    Later steps start from files every executor can read, so a lost executor
    costs a re-read and not a recomputation. For the same reason the session is
    told to delete shuffle files as soon as the query that wrote them ends;
    otherwise they fill the executors' disks until the driver collects garbage.
    """
    df.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame) -> DataFrame:
    """A stored table of ids, to be broadcast in a join if it has ``BROADCAST_ROWS`` rows or fewer.

    The other side is then joined where it lies; a longer table is shuffled with it.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas inside use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def packed(df: DataFrame, added: Sequence[str], keep: Sequence[str] | None = None) -> Column:
    """The input columns to return (all, or ``keep``) as one struct named ``row``.

    Operators work beside it under names of their own, so no input column can
    clash with them; columns named like an ``added`` one are left out.
    """
    names = [c for c in (df.columns if keep is None else keep) if c.lower() not in {a.lower() for a in added}]
    return F.struct(*[df[c] for c in names]).alias("row")
