"""Lifecycle folds: an event log folded into one row per entity.

The fold is a single ``groupBy(entity).agg(...)`` of conditional ``min``/``max``
aggregates, so it needs no sort and no per-status joins, and Spark combines rows
map-side before the shuffle: an entity holding a large share of the log sends one
partial row per map task, not its rows. Counting repeated events by distinct
event id makes exact copies of a log row count once without a separate
de-duplication pass over the log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_milestones(log: DataFrame, entity: str, status: str, time: str,
                    first_of: Mapping[str, object], last_of: Mapping[str, object] | None = None,
                    count_of: Mapping[str, object] | None = None,
                    event_id: str | None = None,
                    statuses: Sequence[object] | None = None,
                    extra: Sequence[Column] = ()) -> DataFrame:
    """One row per entity with the first and last time of chosen statuses.

    first_of   output column -> status whose earliest ``time`` it holds
    last_of    output column -> status whose latest ``time`` it holds
    count_of   output column -> status whose rows it counts (whatever their time);
               with ``event_id`` rows are counted once per distinct id
    statuses   only rows with these statuses take part; an entity gets a row
               when it has at least one of them
    NULL times never become milestones.
    """
    rows = log if statuses is None else log.where(F.col(status).isin(list(statuses)))
    st, ts = F.col(status), F.col(time)
    aggs = [F.min(F.when(st == F.lit(code), ts)).alias(name) for name, code in first_of.items()]
    aggs += [F.max(F.when(st == F.lit(code), ts)).alias(name)
             for name, code in (last_of or {}).items()]
    for name, code in (count_of or {}).items():
        if event_id is not None:
            aggs.append(F.count_distinct(F.when(st == F.lit(code), F.col(event_id))).alias(name))
        else:
            aggs.append(F.count_if(st == F.lit(code)).alias(name))
    aggs += list(extra)
    return rows.groupBy(entity).agg(*aggs)


def absolute_gap(start: Column, end: Column) -> Column:
    """Absolute difference of two time columns; NULL when either is missing."""
    return F.abs(end - start)


def phase_durations(df: DataFrame, phases: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Add one absolute duration column per phase, from its start and end columns."""
    return df.withColumns({name: absolute_gap(a, b) for name, (a, b) in phases.items()})
