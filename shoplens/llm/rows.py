"""Names for rows that need none of their own, so small verdicts can be joined back to whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(df: DataFrame) -> Column:
    """128 bits that equal rows share and different rows do not; columns that hold maps are left out."""
    columns = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind]
    nulls = F.array(*[c.isNull() for c in columns])
    return F.struct(*[F.xxhash64(F.lit(i), nulls, *columns).alias(f"k{i}") for i in (1, 2)])
