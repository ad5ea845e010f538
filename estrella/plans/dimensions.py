"""The seven dimensions of the courier warehouse.

Each builder takes source DataFrames and returns the dimension with its
surrogate key first and the load date last. Keys are consecutive from 1 in
natural-key order. Catalogue joins (customer type, city, department) are plain
equi-joins: Spark broadcasts them when their measured size is under the
broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.functions.labels import day_period
from estrella.functions.text import fill_unspecified
from estrella.operators.conform import load_date_column
from estrella.operators.keys import surrogate_keys
from estrella.plans.model import CALENDAR_END, CALENDAR_START


def dim_date(spark: SparkSession, load_date=None, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; weekday 0 is Monday.

    The key is the day's offset from ``start`` plus one, so it is consecutive in
    date order without any sort.
    """
    days = spark.sql(f"SELECT explode(sequence(DATE'{start.isoformat()}', "
                     f"DATE'{end.isoformat()}', INTERVAL 1 DAY)) AS fecha")
    fecha = F.col("fecha")
    return days.select(
        (F.datediff(fecha, F.lit(start)) + 1).cast("long").alias("key_dim_fecha"),
        fecha,
        F.year(fecha).alias("anio"), F.month(fecha).alias("mes"),
        F.dayofmonth(fecha).alias("dia"), F.weekday(fecha).alias("dia_semana"),
        load_date_column(load_date).alias("saved"))


def dim_hour(spark: SparkSession, load_date=None) -> DataFrame:
    """The 24 hours of the day with their period; the key is the hour plus one."""
    hora = F.col("id").cast("int")
    return spark.range(24, numPartitions=1).select(
        (hora + 1).cast("long").alias("key_dim_hora"), hora.alias("hora"),
        day_period(hora).alias("periodo_dia"), load_date_column(load_date).alias("saved"))


def dim_customer(cliente: DataFrame, tipo_cliente: DataFrame, ciudad: DataFrame,
                 load_date=None) -> DataFrame:
    """Every customer with its type and city names (NULL when unmatched)."""
    types = tipo_cliente.select(F.col("tipo_cliente_id").alias("_tipo_id"),
                                F.col("nombre").alias("tipo_cliente"))
    cities = ciudad.select(F.col("ciudad_id").alias("_ciudad_id"), F.col("nombre").alias("ciudad"))
    rows = (cliente.join(types, cliente["tipo_cliente_id"] == types["_tipo_id"], "left")
            .join(cities, cliente["ciudad_id"] == cities["_ciudad_id"], "left")
            .select("cliente_id", "nombre", "nit_cliente", "tipo_cliente", "sector", "email",
                    "telefono", "direccion", "nombre_contacto", "ciudad"))
    return surrogate_keys(rows, "key_dim_cliente", ["cliente_id"], cheap_input=True).withColumn(
        "saved", load_date_column(load_date))


def dim_courier(mensajero: DataFrame, ciudad: DataFrame, load_date=None) -> DataFrame:
    """Every courier; a missing, unmatched, NULL or empty city reads 'No especificado'."""
    cities = ciudad.select(F.col("ciudad_id").alias("_ciudad_id"), F.col("nombre").alias("_ciudad"))
    rows = (mensajero.join(cities, mensajero["ciudad_operacion_id"] == cities["_ciudad_id"], "left")
            .select(F.col("id").alias("mensajero_id"),
                    F.col("fecha_entrada").cast("date").alias("fecha_entrada"),
                    F.col("fecha_salida").cast("date").alias("fecha_salida"),
                    fill_unspecified(F.col("_ciudad")).alias("ciudad_operacion"), "activo"))
    return surrogate_keys(rows, "key_dim_mensajero", ["mensajero_id"], cheap_input=True).withColumn(
        "saved", load_date_column(load_date))


def dim_branch(sede: DataFrame, ciudad: DataFrame, departamento: DataFrame,
               load_date=None) -> DataFrame:
    """Branches whose city and department both exist; the others are left out."""
    cities = ciudad.select(F.col("ciudad_id").alias("_ciudad_id"),
                           F.col("nombre").alias("ciudad_sede"),
                           F.col("departamento_id").alias("_dep_id"))
    deps = departamento.select(F.col("departamento_id").alias("_dep_key"),
                               F.col("nombre").alias("departamento_sede"))
    rows = (sede.join(cities, sede["ciudad_id"] == cities["_ciudad_id"])
            .join(deps, F.col("_dep_id") == deps["_dep_key"])
            .select("sede_id", F.col("nombre").alias("nombre_sede"),
                    F.col("direccion").alias("direccion_sede"), "ciudad_sede", "departamento_sede"))
    return surrogate_keys(rows, "key_dim_sede", ["sede_id"], cheap_input=True).withColumn(
        "saved", load_date_column(load_date))


def dim_incident(novedad_servicio: DataFrame, load_date=None) -> DataFrame:
    """One row per reported incident, text kept byte for byte; as large as the incident log."""
    rows = novedad_servicio.select(F.col("id").alias("novedad_id"), "tipo_novedad_id", "descripcion")
    return surrogate_keys(rows, "key_dim_novedad", ["novedad_id"], cheap_input=True).withColumn(
        "saved", load_date_column(load_date))


def dim_status(estado: DataFrame, load_date=None) -> DataFrame:
    """Each status of the catalogue (codes only seen in the log are not added)."""
    rows = estado.select(F.col("id").alias("estado_id"), F.col("nombre").alias("nombre_estado"),
                         "descripcion")
    return surrogate_keys(rows, "key_dim_estado", ["estado_id"], cheap_input=True).withColumn(
        "saved", load_date_column(load_date))


def build_dimensions(spark: SparkSession, src: dict[str, DataFrame], load_date=None
                     ) -> dict[str, DataFrame]:
    """All seven dimensions from the source tables, by warehouse table name."""
    return {
        "dim_fecha": dim_date(spark, load_date),
        "dim_hora": dim_hour(spark, load_date),
        "dim_cliente": dim_customer(src["cliente"], src["tipo_cliente"], src["ciudad"], load_date),
        "dim_mensajero": dim_courier(src["mensajero"], src["ciudad"], load_date),
        "dim_sede": dim_branch(src["sede"], src["ciudad"], src["departamento"], load_date),
        "dim_novedad": dim_incident(src["novedad_servicio"], load_date),
        "dim_estado": dim_status(src["estado"], load_date),
    }
