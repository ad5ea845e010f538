"""Forecasts for planning: services per city and day, and the delivery time to promise a customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.functions.clock import seconds_to_date, seconds_to_hour

FORECAST_DAYS = 28
# Days before the forecast that it learns from, in whole weeks.
LEARNT_DAYS = 56
# Groups of services whose promises are learnt from the other groups.
FOLDS = 5
# Fewer delivered services than this at an hour of day say too little; the promise for all hours is used.
LEAST_PER_HOUR = 200


def city_demand_forecast(milestones: DataFrame, sede: DataFrame, ciudad: DataFrame,
                         first_day: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Expected and real services started per branch city and day, for four weeks from ``first_day``.

    A city's daily mean over the last eight weeks is multiplied by how busy that weekday is in all
    cities together. Single cities start too few services a day for weekday figures of their own.
    """
    day = F.lit(first_day).cast("date")
    cities = ciudad.select("ciudad_id").where("ciudad_id is not null")
    started = (milestones.where("iniciado_s is not null and sede_id is not null")
               .select("sede_id", seconds_to_date(F.col("iniciado_s")).alias("fecha"))
               .where(F.col("fecha").between(F.date_sub(day, LEARNT_DAYS), F.date_add(day, FORECAST_DAYS - 1)))
               .groupBy("sede_id", "fecha").agg(F.count("*").alias("n")))
    daily = (started.join(sede.select("sede_id", "ciudad_id"), "sede_id").join(cities, "ciudad_id", "left_semi")
             .groupBy("ciudad_id", "fecha").agg(F.sum("n").alias("servicios")))
    learnt = daily.where(F.col("fecha") < day)
    means = learnt.groupBy("ciudad_id").agg((F.sum("servicios") / LEARNT_DAYS).alias("media"))
    weekdays = learnt.groupBy(F.weekday("fecha").alias("dia")).agg(F.sum("servicios").alias("n"))
    weekdays = weekdays.select("dia", (7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("factor"))  # 7 rows
    days = F.explode(F.sequence(day, F.date_add(day, FORECAST_DAYS - 1))).alias("fecha")
    rows = cities.select("ciudad_id", days).withColumn("dia", F.weekday("fecha"))
    return (rows.join(F.broadcast(weekdays), "dia", "left").join(means, "ciudad_id", "left")
            .join(daily, ["ciudad_id", "fecha"], "left")
            .select("ciudad_id", "fecha", F.coalesce(F.col("media") * F.coalesce("factor", F.lit(0.0)), F.lit(0.0)).alias("pronostico"),
                    F.coalesce("servicios", F.lit(0)).alias("servicios")))


def delivery_time_promise(milestones: DataFrame, certainty: float = 0.9) -> DataFrame:
    """Time within which a service will be delivered with the given certainty, known when it starts.

    The promise is that quantile of real delivery times at the same hour of day. Services are dealt to
    FOLDS groups, and each learns from the other groups only, never from itself.
    """
    real = F.col("entregado_s") - F.col("iniciado_s")
    rows = milestones.where("iniciado_s is not null").select(
        "servicio_id", F.when(real >= 0, real).alias("real_segundos"), seconds_to_hour(F.col("iniciado_s")).alias("hora"),
        F.pmod(F.xxhash64("servicio_id"), F.lit(FOLDS)).cast("int").alias("grupo"))
    # Times are counted first; few different ones remain, however many services there are.
    times = rows.where("real_segundos is not null").groupBy("grupo", "hora", "real_segundos").agg(F.count("*").alias("n"))
    others = times.select("hora", "real_segundos", "n", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda g: g != F.col("grupo"))).alias("grupo"))
    quantile = F.expr(f"percentile(real_segundos, {certainty}, n)")
    hourly = others.groupBy("grupo", "hora").agg(quantile.alias("de_hora"), F.sum("n").alias("n_hora"))
    overall = others.groupBy("grupo").agg(quantile.alias("de_todas"))
    # With so few services that all are in one group, the longest time of another service is promised.
    longest = (rows.where("real_segundos is not null").orderBy(F.desc("real_segundos"), "servicio_id").limit(2)
               .agg(F.max_by("servicio_id", F.struct("real_segundos", -F.col("servicio_id"))).alias("mas_largo"),
                    F.max("real_segundos").alias("maximo"), F.count("*").alias("hay"), F.min("real_segundos").alias("segundo")))
    alone = F.when(F.col("mas_largo").isNull() | (F.col("mas_largo") != F.col("servicio_id")), F.col("maximo")).when(
        F.col("hay") > 1, F.col("segundo"))
    by_hour = F.when(F.col("n_hora") >= LEAST_PER_HOUR, F.col("de_hora"))
    return (rows.join(F.broadcast(hourly), ["grupo", "hora"], "left").join(F.broadcast(overall), "grupo", "left")
            .join(F.broadcast(longest))  # one row
            .select("servicio_id", "real_segundos", F.coalesce(by_hour, "de_todas", alone.cast("double")).alias("promesa_segundos")))
