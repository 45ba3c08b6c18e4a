"""Working through sorted partitions as a stream, inside ``mapInPandas``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pandas as pd


def by_key(batches: Iterable[pd.DataFrame], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Runs of rows with equal first ``n_keys`` columns, from batches sorted by them."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    return groupby(rows, key=lambda row: row[:n_keys])


def frames(rows: Iterable[tuple], schema: str, size: int = 1000) -> Iterator[pd.DataFrame]:
    """Rows as data frames of at most ``size`` rows, with the column names of a schema string."""
    names, rows = [c.split()[0] for c in schema.split(", ")], iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=names)
