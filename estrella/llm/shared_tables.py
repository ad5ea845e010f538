"""Small helpers for tables that several steps of an operator share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estrella.session import ensure_checkpoint_dir


# Has Spark delete the shuffle files of a query when it ends, not when the driver collects its garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the files instead of computing the rows again, also after executors are lost.
    ``free_shuffles`` frees the disk that computing them took, for steps that shuffle much.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new query, which takes up the setting
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def without(df: DataFrame, *names: str) -> DataFrame:
    """Leave out columns that an operator is about to add under the same name, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def parts_for(rows: int, per_part: int) -> int:
    """Number of parts that keeps each near ``per_part`` rows."""
    return max(1, -(-rows // per_part))
