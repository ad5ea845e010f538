"""Reusable analytics: counts per grain, shares, top per group, exact quantiles, trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrella.operators.lookup import bounded_broadcast


def grain_count(df: DataFrame, grain: Sequence[str], count_col: str,
                drop_null_keys: bool = True) -> DataFrame:
    """Rows per combination of ``grain``; rows with a NULL grain key are left out."""
    rows = df.dropna(subset=list(grain)) if drop_null_keys else df
    return rows.groupBy(*grain).agg(F.count(F.lit(1)).alias(count_col))


def total_over(count: str, partition: Sequence[str] = ()) -> Column:
    """Sum of ``count`` over a partition of an already aggregated frame.

    Use it on aggregated frames only: an empty ``partition`` moves every row to
    one task, which is fine for a few dozen report rows and nothing more.
    """
    return F.sum(count).over(Window.partitionBy(*partition))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  keep_ties: bool = True, k: int = 1) -> DataFrame:
    """Rows ranked within ``k`` per group by ``order``; ties share a rank when kept.

    Spark plans the rank filter with a partial group limit before the shuffle,
    so a large group sends at most its top rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_rank", rank.over(w)).where(F.col("_rank") <= k).drop("_rank")


def exact_percentile(value: Column, q: float | Sequence[float]) -> Column:
    """Exact percentile(s), linearly interpolated between order statistics.

    Spark keeps a value -> frequency map per group, merged map-side, so memory
    grows with the number of distinct values, not rows. Feed it whole seconds or
    counts, whose distinct values are bounded by their range.
    """
    if isinstance(q, (list, tuple)):
        return F.percentile(value, F.array(*[F.lit(float(x)) for x in q]))
    return F.percentile(value, F.lit(float(q)))


def upper_fence_trim(df: DataFrame, group: Column, value: str, factor: float = 1.5,
                     labels: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose ``value`` is at most Q3 + factor * (Q3 - Q1) of their group.

    Quartiles are exact and interpolated; there is no lower fence. ``group`` is a
    column expression; when it can only take the given ``labels`` the one-row-per-
    group fence table is broadcast outright, otherwise its size is checked first.
    Broadcasting matters: a shuffle on the group would put each group in one task.
    """
    tagged = df.withColumn("_group", group)
    quartiles = tagged.groupBy("_group").agg(
        exact_percentile(F.col(value), [0.25, 0.75]).alias("_q"))
    fences = quartiles.select(
        "_group", (F.col("_q")[1] + (F.col("_q")[1] - F.col("_q")[0]) * F.lit(factor)).alias("_fence"))
    fences = F.broadcast(fences) if labels is not None else bounded_broadcast(fences, 100_000)
    return (tagged.join(fences, "_group")
            .where(F.col(value) <= F.col("_fence")).drop("_fence"))
