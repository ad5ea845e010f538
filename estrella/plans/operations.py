"""Analyses for daily operations: incidents against the status log, busy couriers, and paths of services."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.functions.clock import SECONDS_PER_DAY, idiv, seconds_of_timestamp
from estrella.operators.nearest import with_nearest
from estrella.plans.model import INCIDENT
from estrella.plans.snapshot import status_events


def incident_status_match(novedad_servicio: DataFrame, estado_servicio: DataFrame) -> DataFrame:
    """For each reported incident, the incident status of its service that is nearest in time.

    ``desfase_segundos`` is negative when the incident was reported before the status.
    """
    reported = novedad_servicio.select(F.col("id").alias("novedad_id"), "servicio_id",
                                       seconds_of_timestamp(F.col("fecha_novedad")).alias("ts_s"))
    statuses = (status_events(estado_servicio).where(F.col("estado_id") == INCIDENT)
                .select("servicio_id", "ts_s", F.col("id").alias("estado_servicio_id")))
    near = with_nearest(reported, statuses, "servicio_id", "ts_s", "estado_servicio_id")
    return near.select("novedad_id", "servicio_id", "estado_servicio_id",
                       (F.col("ts_s") - F.col("event_ts_s")).alias("desfase_segundos"))


def courier_utilization_daily(milestones: DataFrame) -> DataFrame:
    """Seconds of each day in which a courier had a service under way, and how many ran at once.

    A service is under way from its assignment up to its delivery. Starts and ends are added up by
    second first, so a courier's day has at most as many rows as seconds, however many services run.
    """
    under_way = milestones.where("mensajero_id is not null and entregado_s > asignado_s").select(
        "mensajero_id", F.col("asignado_s").alias("desde"), F.col("entregado_s").alias("hasta"))
    first, last = idiv(F.col("desde"), SECONDS_PER_DAY), idiv(F.col("hasta") - 1, SECONDS_PER_DAY)
    daily = under_way.select("*", F.explode(F.sequence(first, last)).alias("dia")).select(
        "mensajero_id", "dia", F.greatest(F.col("desde") - F.col("dia") * SECONDS_PER_DAY, F.lit(0)).alias("desde"),
        F.least(F.col("hasta") - F.col("dia") * SECONDS_PER_DAY, F.lit(SECONDS_PER_DAY)).alias("hasta"))
    changes = daily.select("mensajero_id", "dia", F.explode(F.array(
        F.struct(F.col("desde").alias("segundo"), F.lit(1).alias("empiezan"), F.lit(0).alias("terminan")),
        F.struct(F.col("hasta").alias("segundo"), F.lit(0).alias("empiezan"), F.lit(1).alias("terminan")))).alias("c"))
    by_second = changes.groupBy("mensajero_id", "dia", "c.segundo").agg(
        F.sum("c.empiezan").alias("empiezan"), F.sum("c.terminan").alias("terminan"))
    order = Window.partitionBy("mensajero_id", "dia").orderBy("segundo")
    running = by_second.select(
        "*", F.sum(F.col("empiezan") - F.col("terminan")).over(order).alias("en_curso"),
        (F.lead("segundo", 1, SECONDS_PER_DAY).over(order) - F.col("segundo")).alias("duracion"))
    return running.groupBy("mensajero_id", "dia").agg(
        F.sum("empiezan").alias("servicios"),
        F.sum(F.when(F.col("en_curso") > 0, F.col("duracion")).otherwise(0)).alias("segundos_ocupado"),
        F.max("en_curso").alias("maximo_simultaneo")).select(
        "mensajero_id", F.date_from_unix_date(F.col("dia").cast("int")).alias("fecha"), "servicios",
        "segundos_ocupado", "maximo_simultaneo")


def status_path_frequency(servicio: DataFrame, estado_servicio: DataFrame) -> DataFrame:
    """How many services took each path through the statuses, and their median time for it.

    The log is dealt by ranges of service and time. Each range turns its part of a service into a
    piece of the path, so only the finished pieces of a busy service meet. Paths are never shortened.
    """
    spark = servicio.sparkSession
    once = status_events(estado_servicio).where("ts_s is not null").distinct()
    ranged = (once.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "servicio_id", "ts_s", "estado_id")
              .select("servicio_id", "ts_s", "estado_id", F.spark_partition_id().alias("tramo")))
    pieces = ranged.groupBy("servicio_id", "tramo").agg(
        F.array_sort(F.collect_list(F.struct("ts_s", "estado_id"))).alias("pasos")).select(
        "servicio_id", F.struct("tramo", F.array_join(F.col("pasos.estado_id").cast("array<string>"), ">").alias("ruta")).alias("tramo"),
        F.element_at("pasos", 1)["ts_s"].alias("desde"), F.element_at("pasos", -1)["ts_s"].alias("hasta"))
    paths = pieces.groupBy("servicio_id").agg(
        F.array_join(F.array_sort(F.collect_list("tramo"))["ruta"], ">").alias("ruta"),
        (F.max("hasta") - F.min("desde")).alias("segundos"))
    known = paths.join(servicio.select(F.col("id").alias("servicio_id")), "servicio_id", "left_semi")
    return known.groupBy("ruta").agg(F.count("*").alias("servicios"), F.percentile("segundos", F.lit(0.5)).alias("mediana_segundos")
                                     ).orderBy(F.desc("servicios"))
