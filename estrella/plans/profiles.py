"""Daily profiles of the status log that can be added up over any span of days.

Each date's profile holds exact counts and two sketches: distinct services and delays. Sketches of
several dates merge into the sketch of their span, so a new date is added from its own rows alone
and a rolling profile never reads the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.clock import event_seconds, seconds_of_timestamp

# Sizes of the sketches. Distinct counts have a standard error of 0.3 %; ranks of quantiles are off
# by less than 0.1 % of the rows in 99 of 100 cases.
DISTINCT_BITS = 17
QUANTILE_SIZE = 4000
PROFILE_SCHEMA = "filas long, sin_tiempo long, servicios binary, retrasos binary, fecha date"


def daily_profiles(estado_servicio: DataFrame) -> DataFrame:
    """One profile for each date on which rows were written; copies of a row count once."""
    once = estado_servicio.select(
        F.to_date("registrado").alias("fecha"), "id", "servicio_id",
        (seconds_of_timestamp(F.col("registrado")) - event_seconds(F.col("fecha"), F.col("hora"))).alias("retraso")).distinct()
    # Rows of one date are first counted in parts, so that a busy date is no single task's work.
    parts = once.groupBy("fecha", F.pmod(F.xxhash64("id"), F.lit(16)).alias("parte")).agg(
        F.count("*").alias("filas"), F.count_if(F.col("retraso").isNull()).alias("sin_tiempo"),
        F.hll_sketch_agg("servicio_id", F.lit(DISTINCT_BITS)).alias("servicios"),
        F.kll_sketch_agg_bigint("retraso", F.lit(QUANTILE_SIZE)).alias("retrasos"))
    return _merged(parts).select("filas", "sin_tiempo", "servicios", "retrasos", "fecha")


def _merged(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("fecha").agg(
        F.sum("filas").alias("filas"), F.sum("sin_tiempo").alias("sin_tiempo"),
        F.hll_union_agg("servicios").alias("servicios"),
        F.kll_merge_agg_bigint("retrasos", F.lit(QUANTILE_SIZE)).alias("retrasos"))


def add_profiles(estado_servicio: DataFrame, path: str) -> None:
    """Store the profiles of the dates in ``estado_servicio``, which holds all rows of each of them.

    A date that is already stored is replaced by the same profile, so adding it again changes nothing.
    """
    (daily_profiles(estado_servicio).repartition("fecha").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("fecha").parquet(path))


def rolling_profile(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """For each stored date, the profile of the ``days`` calendar days up to it."""
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(path)
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("fecha", n))).alias("fecha")
    spans = stored.select("filas", "sin_tiempo", "servicios", "retrasos", later)
    merged = _merged(spans.join(stored.select("fecha"), "fecha", "left_semi"))
    timed = F.col("filas") > F.col("sin_tiempo")
    quantile = lambda q: F.when(timed, F.kll_sketch_get_quantile_bigint("retrasos", F.lit(q))).cast("double")
    return merged.select("fecha", "filas", "sin_tiempo", F.hll_sketch_estimate("servicios").alias("servicios_aprox"),
                         quantile(0.5).alias("retraso_p50"), quantile(0.99).alias("retraso_p99"))
