"""Dated versions of a table's rows, kept by merging one extract after another.

Open versions are one stored table. Versions that a merge closes never change again, so they form
a table of their own for each date: a merge reads and rewrites the open versions alone, however
long the history is. Both become visible with one commit of the :class:`TableStore`, so a stopped
merge leaves the history as it was and can be run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrella.sources.sinks import TableStore, new_version

SINCE, UNTIL = "vigente_desde", "vigente_hasta"


class OutOfOrder(ValueError):
    """An extract is older than one that has been merged already."""


def _unchanged(columns: list[str]) -> Column:
    """Both sides agree in every column; NULL agrees only with NULL, text is compared exactly."""
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`"))
    return same


def merge_history(store: TableStore, table: str, extract: DataFrame, key: str, date: _dt.date) -> DataFrame:
    """Merge a whole extract, dated ``date``, into the stored history and return the history.

    A new or changed row opens a version at ``date``; the open version of a changed or missing row
    ends there; unchanged rows keep theirs. Merging the latest extract again changes nothing, and a
    corrected extract of the same date replaces the versions that began on it. An extract older than
    the latest merged one raises :class:`OutOfOrder`. Keys must be unique and not NULL in an extract,
    and its columns stay the same from merge to merge.
    """
    columns, day, version = extract.columns, F.lit(date).cast("date"), new_version()
    stored, open_table, closed_table = store.current(), f"{table}_abierta", f"{table}_hasta_{date:%Y%m%d}"
    latest = max((t for t in stored if t.startswith(f"{table}_hasta_")), default=closed_table)
    if closed_table < latest:
        raise OutOfOrder(f"{table}: {date} is before the latest merged extract ({latest})")
    old = (store.read(open_table) if open_table in stored else extract.limit(0).withColumn(SINCE, day)).alias("old")
    pairs = extract.alias("new").join(old, F.col(f"new.`{key}`") == F.col(f"old.`{key}`"), "full")
    # A key is NULL only on the side that lacks the row.
    in_new, in_old = F.col(f"new.`{key}`").isNotNull(), F.col(f"old.`{key}`").isNotNull()
    kept = in_new & in_old & _unchanged(columns)
    opened = pairs.where(in_new).select(*[F.col(f"new.`{c}`").alias(c) for c in columns],
                                        F.when(kept, F.col(f"old.{SINCE}")).otherwise(day).alias(SINCE))
    closed = (pairs.where(in_old & ~kept & (F.col(f"old.{SINCE}") < day))
              .select(*[F.col(f"old.`{c}`").alias(c) for c in [*columns, SINCE]], day.alias(UNTIL)))
    if closed_table in stored:  # this date has been merged before
        closed = closed.unionByName(store.read(closed_table))
    store.publish({open_table: store.stage(opened, open_table, version),
                   closed_table: store.stage(closed, closed_table, version)}, version)
    return read_history(store, table)


def read_history(store: TableStore, table: str) -> DataFrame:
    """All versions of a stored history; those still open have no end."""
    stored = store.current()
    opened = store.read(f"{table}_abierta").withColumn(UNTIL, F.lit(None).cast("date"))
    closed = [path for name, path in stored.items() if name.startswith(f"{table}_hasta_")]
    return opened.unionByName(store.spark.read.schema(opened.schema).parquet(*closed))
