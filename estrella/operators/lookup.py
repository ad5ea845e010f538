"""Dimension lookups and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked, and the join is left to a shuffle join (with adaptive
    execution still free to broadcast it from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dimension_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     surrogate: str, how: str = "left", broadcast: bool = False) -> DataFrame:
    """Attach ``dim``'s surrogate key to ``fact`` by natural key.

    With ``how='left'`` a miss keeps the fact row with a NULL key. A duplicated
    natural key in the dimension multiplies fact rows, which the lookup audit
    exposes. Pass ``broadcast=True`` only for dimensions whose size is bounded.
    """
    side = dim.select(F.col(dim_key).alias("_lookup_nk"), F.col(surrogate))
    if broadcast:
        side = F.broadcast(side)
    joined = fact.join(side, fact[fact_key] == side["_lookup_nk"], how)
    return joined.drop("_lookup_nk")
