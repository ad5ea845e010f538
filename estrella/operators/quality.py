"""Data-quality profiles and constraint checks, each returned as a DataFrame.

All profiles are single-pass aggregations (one scan per input table); results
with one row per column or rule are produced by reshaping the aggregate row
with ``inline``, never by looping over collected data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrella.functions.numeric import percent
from estrella.operators.analytics import top_per_group


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type, table row count and NULL count."""
    parts = []
    for name, df in tables.items():
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(name).alias("tabla"), F.lit(f.name).alias("columna"),
                                  F.lit(f.dataType.simpleString()).alias("tipo"),
                                  F.col("_rows").alias("filas"),
                                  (F.col("_rows") - F.col(f"_nn{i}")).alias("nulos"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(stats.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Row count and exact distinct count of each column (output name -> column)."""
    return df.agg(F.count(F.lit(1)).alias("filas"),
                  *[F.count_distinct(F.col(c)).alias(name) for name, c in columns.items()])


def value_distribution(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(column)))


def repeated_values(df: DataFrame, entity: str, value: str, event_id: str,
                    count_name: str = "servicios") -> DataFrame:
    """Per value, the number of entities that recorded it under more than one event id."""
    per = df.groupBy(entity, value).agg(F.count_distinct(event_id).alias("_n"))
    return (per.where(F.col("_n") > 1).groupBy(value).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(value))


def busiest_entity_trace(df: DataFrame, entity: str, order: Sequence[Column]) -> DataFrame:
    """All rows of the entity with the most rows (ties: smallest entity), in ``order``.

    The row count per entity is a partial aggregation; the top entity is a
    bounded top-1 and is broadcast back as a single row.
    """
    top = (df.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc(entity)).limit(1).select(entity))
    return df.join(F.broadcast(top), entity, "left_semi").select(*df.columns).orderBy(*order)


def presence_profile(df: DataFrame, items: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per item ``(name, date_col, time_col)``: rows with both present, percent, and gaps."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, d, t) in enumerate(items):
        aggs += [F.count_if(F.col(d).isNotNull() & F.col(t).isNotNull()).alias(f"_p{i}"),
                 F.count_if(F.col(d).isNull()).alias(f"_d{i}"),
                 F.count_if(F.col(t).isNull()).alias(f"_t{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("hito"), F.col(f"_p{i}").alias("presentes"),
                              percent(F.col(f"_p{i}"), F.col("_rows")).alias("porcentaje"),
                              F.col(f"_d{i}").alias("sin_fecha"), F.col(f"_t{i}").alias("sin_hora"))
                     for i, (name, _, _) in enumerate(items)])
    return stats.select(F.inline(rows))


def order_violations(df: DataFrame, entity: str, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adjacent present steps whose time runs backwards, one row per offending pair.

    Absent steps are skipped, equal times pass. Works row by row on arrays, so
    it needs no shuffle.
    """
    present = F.filter(F.array(*[F.struct(F.lit(name).alias("paso"), ts.alias("ts"))
                                 for name, ts in steps]), lambda s: s["ts"].isNotNull())
    pairs = F.arrays_zip(F.slice(present, 1, F.greatest(F.size(present) - 1, F.lit(0))).alias("a"),
                         F.slice(present, 2, F.greatest(F.size(present) - 1, F.lit(0))).alias("b"))
    exploded = df.select(entity, F.explode(pairs).alias("_p"))
    return (exploded.where(F.col("_p.b.ts") < F.col("_p.a.ts"))
            .select(entity, F.col("_p.a.paso").alias("paso"), F.col("_p.b.paso").alias("siguiente"),
                    F.col("_p.a.ts").alias("ts"), F.col("_p.b.ts").alias("ts_siguiente")))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each column; ties by smaller value."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("columna"),
                                                 F.col(c).cast("string").alias("valor"))
                                        for c in columns])).alias("_v")).select("_v.*")
    counts = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))
    return (top_per_group(counts, ["columna"], [F.desc("n"), F.asc("valor")], keep_ties=False, k=k)
            .orderBy("columna", F.desc("n"), "valor"))


def row_counts(steps: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named frame, as ``(paso, filas)`` rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("paso"), "filas")
             for name, df in steps]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def earliest_per_group(df: DataFrame, group: str, ts: str, tie: str, k: int = 3) -> DataFrame:
    """Each group's range of ``ts`` and its ``k`` earliest rows (ties by ``tie``).

    Rows equal in both are copies and count once. They share a rank, so every map task sends
    only its own earliest rows and the table itself is not shuffled.
    """
    ranges = df.groupBy(group).agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))
    rank = F.dense_rank().over(Window.partitionBy(group).orderBy(ts, tie))
    sample = df.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank").dropDuplicates([group, ts, tie])
    return sample.join(ranges, group)


def reference_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``column`` names no parent row (non-NULL only), and rows where it is NULL.

    Child values are counted per distinct value first, so a hot value costs one
    row in the join; the parent side is reduced to its distinct keys.
    """
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    joined = per_value.join(keys, per_value["_v"] == keys["_k"], "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_k").isNull(), F.col("_n"))),
                   F.lit(0)).cast("long").alias("huerfanos"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulos"))


def constraint_violations(table: str, df: DataFrame, key: str, not_null: Sequence[str],
                          lengths: Mapping[str, int],
                          references: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of one table, one row per rule: pk, not_null:, length:, fk:.

    ``references`` maps a column to the dimension frame whose same-named key it
    must name; NULL references are legal. The key and all references are counted
    per value in one pass, so a frequent value costs one row in the join.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    aggs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"length:{c}") for c, n in lengths.items()]
    single = df.agg(F.lit(0).alias("_"), *aggs)
    rules = [F.struct(F.lit(a).alias("regla"), F.col(f"`{a}`").cast("long").alias("violaciones"))
             for a in [f"not_null:{c}" for c in not_null] + [f"length:{c}" for c in lengths]]
    parts = [single.select(F.inline(F.array(*rules)))] if rules else []
    columns = {"pk": key} | {f"fk:{c}": c for c in references}
    entry = lambda rule, c: F.struct(F.lit(rule).alias("_rule"), F.col(c).cast("string").alias("_value"))
    counted = (df.select(F.inline(F.array(*[entry(rule, c) for rule, c in columns.items()])))
               .groupBy("_rule", "_value").agg(F.count(F.lit(1)).alias("_n")))
    broken = F.col("_n") > 1
    if references:
        known = reduce(DataFrame.union, [dim.select(entry(f"fk:{c}", c).alias("_e")).select("_e.*")
                                         for c, dim in references.items()])
        known = known.where(F.col("_value").isNotNull()).distinct().withColumn("_known", F.lit(True))
        counted = counted.join(known, ["_rule", "_value"], "left")
        broken = F.when(F.col("_rule") == "pk", broken).otherwise(F.col("_value").isNotNull() & F.col("_known").isNull())
    totals = counted.where(broken).agg(F.lit(0).alias("_"), *[
        F.coalesce(F.sum(F.when(F.col("_rule") == rule, F.col("_n"))), F.lit(0)).alias(rule) for rule in columns])
    parts.append(totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("regla"), F.col(f"`{rule}`").cast("long").alias("violaciones")) for rule in columns]))))
    return reduce(DataFrame.union, parts).select(F.lit(table).alias("tabla"), "regla", "violaciones")
