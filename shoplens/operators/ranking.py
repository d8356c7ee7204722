"""Ranking operators: global top-k, top-k per group, ties kept or cut, share remarks.

Per-group limits compare ``row_number``/``rank`` with a literal, which Spark
turns into a ``WindowGroupLimit`` on both sides of the shuffle, so only k rows
per group and partition cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import OTHER_LABEL, format_percent, ratio


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` (keys compared in order, not weighted)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    ties: bool = False, rank_col: str | None = None) -> DataFrame:
    """At most k rows per group (``ties=False``), or every row ranked k or better (``ties=True``).

    With ties kept, the rank is ``1 + rows strictly ahead`` (``rank()``), so a
    group may return more than k rows. ``rank_col`` names an output rank column.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    name = rank_col or "_rank"
    ranked = df.withColumn(name, fn.over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def leading_share_remark(counts: DataFrame, group: Sequence[str], label: str, count: str,
                         leaders: int = 2, other_label: str = OTHER_LABEL) -> DataFrame:
    """Per group: total count and a remark like ``A:50.00%,B:25.00%,其他:25.00%``.

    ``counts`` holds one row per (group, label) with its count. The remark
    names the ``leaders`` largest labels (ties by label in code-point order),
    then the remainder under ``other_label``, always present even at 0.00%.
    The remainder is computed from integer counts. Each group collects one
    entry per label, so the number of distinct labels bounds its size.
    """
    total = F.sum(count)
    agg = counts.groupBy(*group).agg(
        total.alias("_total"),
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col(count)).alias("neg"), F.col(label).alias("label"),
                                                       F.col(count).alias("n")))), 1, leaders).alias("_lead"),
    )
    named = F.transform(
        "_lead", lambda e: F.concat(e["label"], F.lit(":"), format_percent(ratio(e["n"], F.col("_total"))))
    )
    rest = F.col("_total") - F.aggregate("_lead", F.lit(0).cast("bigint"), lambda acc, e: acc + e["n"])
    remark = F.concat_ws(",", F.array_append(named, F.concat(F.lit(other_label + ":"), format_percent(ratio(rest, "_total")))))
    return agg.select(*group, F.col("_total").alias(count), remark.alias("remark"))
