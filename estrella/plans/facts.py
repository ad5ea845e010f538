"""The hourly, daily and incident facts.

The hourly and daily facts are derived from the stored snapshot. The branch of a
snapshot row is found by one of two rules:

``customer``  the branch whose id equals the customer's id (the historical rule:
              each customer has at most one branch);
``own``       the branch named by the service itself (``servicio.sede_id``).

The incident fact pairs incidents with services either by the historical rule
(an incident id equal to the service's customer id, which repeats an incident
once per service of that customer) or by the incident's own service column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.operators.analytics import grain_count
from estrella.operators.conform import load_date_column
from estrella.operators.keys import surrogate_keys, without_key
from estrella.operators.lookup import dimension_lookup

HOURLY_GRAIN = ["key_dim_fecha", "key_dim_cliente", "key_dim_sede", "key_dim_mensajero",
                "key_dim_hora", "servicio_id"]
DAILY_GRAIN = ["key_dim_fecha", "key_dim_cliente", "key_dim_sede", "key_dim_mensajero",
               "servicio_id"]
INCIDENT_COLUMNS = ["key_hecho_novedades_servicio", "key_dim_fecha", "key_dim_cliente",
                    "key_dim_novedad", "fecha_hora_novedad", "descripcion", "saved"]


def _with_branch(rows: DataFrame, dim_cliente: DataFrame, dim_sede: DataFrame, rule: str,
                 servicio: DataFrame | None) -> DataFrame:
    """Attach ``key_dim_sede``; rows without a customer or branch match are dropped."""
    customers = dim_cliente.select("key_dim_cliente", "cliente_id")
    if rule == "customer":
        # Pre-join the two dimensions (one row per customer) so the fact joins once.
        branch_of_customer = customers.join(
            dim_sede.select(F.col("sede_id").alias("cliente_id"), "key_dim_sede"), "cliente_id")
        return rows.join(branch_of_customer.select("key_dim_cliente", "key_dim_sede"),
                         "key_dim_cliente")
    if rule == "own":
        if servicio is None:
            raise ValueError("the own-branch rule needs the servicio table")
        own = servicio.select(F.col("id").alias("servicio_id"), "sede_id")
        with_sede = (rows.join(customers.select("key_dim_cliente"), "key_dim_cliente", "left_semi")
                     .join(own, "servicio_id"))
        return with_sede.join(dim_sede.select("sede_id", "key_dim_sede"), "sede_id").drop("sede_id")
    raise ValueError(f"unknown branch rule {rule!r}")


def fact_hourly(snapshot: DataFrame, dim_cliente: DataFrame, dim_sede: DataFrame,
                load_date=None, rule: str = "customer",
                servicio: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """``hecho_entrega_servicio_hora``: started services counted per hourly grain."""
    started = snapshot.where(F.col("hora_iniciado").isNotNull()).select(
        "servicio_id", "key_dim_fecha", "key_dim_cliente", "key_dim_mensajero", "key_dim_hora")
    counted = grain_count(_with_branch(started, dim_cliente, dim_sede, rule, servicio),
                          HOURLY_GRAIN, "cantidad_servicios")
    keyed = without_key(counted, "key_hecho_entrega_servicio_hora") if not numbered else surrogate_keys(
        counted, "key_hecho_entrega_servicio_hora", ["servicio_id"] + HOURLY_GRAIN[:-1])
    return keyed.select("key_hecho_entrega_servicio_hora", *HOURLY_GRAIN, "cantidad_servicios",
                        load_date_column(load_date).alias("saved"))


def fact_daily(snapshot: DataFrame, dim_fecha: DataFrame, dim_cliente: DataFrame,
               dim_sede: DataFrame, load_date=None, rule: str = "customer",
               servicio: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """``hecho_entrega_servicio_diaria``: started services in the calendar, per daily grain."""
    in_calendar = (snapshot.where(F.col("fecha_iniciado").isNotNull())
                   .select("servicio_id", "key_dim_fecha", "key_dim_cliente", "key_dim_mensajero")
                   .join(F.broadcast(dim_fecha.select("key_dim_fecha")), "key_dim_fecha", "left_semi"))
    counted = grain_count(_with_branch(in_calendar, dim_cliente, dim_sede, rule, servicio),
                          DAILY_GRAIN, "cantidad_servicios_dia")
    keyed = without_key(counted, "key_hecho_entrega_servicio_diaria") if not numbered else surrogate_keys(
        counted, "key_hecho_entrega_servicio_diaria", ["servicio_id"] + DAILY_GRAIN[:-1])
    return keyed.select("key_hecho_entrega_servicio_diaria", *DAILY_GRAIN, "cantidad_servicios_dia",
                        load_date_column(load_date).alias("saved"))


def fact_incident(novedad_servicio: DataFrame, servicio: DataFrame, dim_fecha: DataFrame,
                  dim_cliente: DataFrame, dim_novedad: DataFrame, load_date=None,
                  rule: str = "customer", numbered: bool = True) -> DataFrame:
    """``hecho_novedades_servicio``: incidents paired with services, with their keys.

    Under the customer rule the service's customer id equals the incident id, so
    the customer key is looked up once per incident, before the fan-out to
    services; the fan-out join is the only one that grows with a hot customer,
    and adaptive execution splits its skewed partitions.
    """
    incidents = novedad_servicio.select(
        F.col("id").alias("novedad_id"), F.to_date("fecha_novedad").alias("fecha_hora_novedad"),
        "descripcion", "servicio_id")
    incidents = dimension_lookup(incidents, dim_novedad, "novedad_id", "novedad_id", "key_dim_novedad")
    incidents = dimension_lookup(incidents, dim_fecha, "fecha_hora_novedad", "fecha", "key_dim_fecha",
                                 broadcast=True)
    if rule == "customer":
        incidents = dimension_lookup(incidents.drop("servicio_id"), dim_cliente, "novedad_id",
                                     "cliente_id", "key_dim_cliente")
        services = servicio.select(F.col("cliente_id").alias("novedad_id"),
                                   F.col("id").alias("_servicio"))
        pairs = incidents.join(services, "novedad_id")
        order = ["novedad_id", "_servicio"]
    elif rule == "own":
        services = servicio.select(F.col("id").alias("servicio_id"), "cliente_id")
        pairs = incidents.join(services, "servicio_id")
        pairs = dimension_lookup(pairs, dim_cliente, "cliente_id", "cliente_id", "key_dim_cliente")
        order = ["novedad_id"]
    else:
        raise ValueError(f"unknown incident rule {rule!r}")
    key = "key_hecho_novedades_servicio"
    rows = pairs.select(*order, "key_dim_fecha", "key_dim_cliente", "key_dim_novedad", "fecha_hora_novedad", "descripcion")
    keyed = surrogate_keys(rows, key, order) if numbered else without_key(rows, key)
    return keyed.withColumn("saved", load_date_column(load_date)).select(*INCIDENT_COLUMNS)
