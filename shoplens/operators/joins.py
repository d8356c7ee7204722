"""Join helpers.

Broadcasting a side skips the shuffle of the other, large side, but is only
safe when the broadcast side is known to be small. ``bounded_broadcast``
checks the row count before hinting; above the bound it leaves the choice to
Catalyst and adaptive execution (sort-merge join, with skew splitting).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when df has at most ``max_rows`` rows, else df unchanged.

    The check reads at most ``max_rows + 1`` rows of df, so it is cheap for the
    dimension tables it is meant for.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join facts to a dimension, broadcasting the dimension when its size allows."""
    return facts.join(bounded_broadcast(dim, max_rows), on, how)


def semi_join_null_safe(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose ``on`` columns are among ``keys``, where a null equals a null."""
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in on])
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on]
    return rows.join(wanted, reduce(lambda a, b: a & b, same), "left_semi")
