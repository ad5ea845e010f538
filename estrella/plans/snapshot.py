"""The accumulating snapshot: the status log folded into one row per service.

Plan, for a log of billions of rows with one runaway service:

1. Project the log to ``(id, servicio_id, estado_id, seconds)``; the event time
   is parsed with native expressions, invalid times become NULL.
2. One aggregation by service (:func:`fold_milestones`): earliest time of each
   milestone, earliest and latest incident, and the number of distinct incident
   row ids, so exact copies of a row count once. Partial aggregation runs before
   the shuffle, so a service with a tenth of the log costs one row per map task.
3. Inner join to the services (unique keys on both sides), then phase durations
   and published columns, computed row-wise in whole-stage code.
4. Dimension lookups (left joins; the calendar and hour dimensions are bounded
   by construction and broadcast) and consecutive keys by service id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.functions.clock import (clock_of_day, duration_text, event_seconds, seconds_to_date,
                                      seconds_to_hour, time_of_day)
from estrella.operators.conform import load_date_column
from estrella.operators.keys import surrogate_keys, without_key
from estrella.operators.lifecycle import fold_milestones
from estrella.operators.lookup import dimension_lookup
from estrella.plans.model import INCIDENT, LIFECYCLE_CODES, MILESTONES, PHASES, SNAPSHOT_MILESTONES

# Columns of the snapshot that depend on the log alone (no dimension keys).
SNAPSHOT_BODY = (["servicio_id"]
                 + [c for m in SNAPSHOT_MILESTONES for c in (f"fecha_{m}", f"hora_{m}")]
                 + [f"tiempo_{p}" for p in PHASES] + ["cantidad_novedades"])

SNAPSHOT_COLUMNS = (["key_hecho_entrega_acumulado", "servicio_id", "key_dim_fecha",
                     "key_dim_cliente", "key_dim_mensajero", "key_dim_hora"]
                    + SNAPSHOT_BODY[1:] + ["saved"])


def status_events(estado_servicio: DataFrame) -> DataFrame:
    """The status log as ``(id, servicio_id, estado_id, ts_s)`` with ts_s in epoch seconds."""
    return estado_servicio.select("id", "servicio_id", "estado_id",
                                  event_seconds(F.col("fecha"), F.col("hora")).alias("ts_s"))


def fold_status_log(events: DataFrame) -> DataFrame:
    """Per service: seconds of each milestone, incident span and incident count.

    Only codes 1-6 take part; a service with any of them gets a row. Incident
    rows count whether or not their time is valid, once per distinct row id.
    """
    firsts = {f"{name}_s": code for name, code in MILESTONES.items()}
    firsts["novedad_s"] = INCIDENT
    return fold_milestones(events, "servicio_id", "estado_id", "ts_s", first_of=firsts,
                           last_of={"ultima_novedad_s": INCIDENT},
                           count_of={"cantidad_novedades": INCIDENT}, event_id="id",
                           statuses=LIFECYCLE_CODES)


def phase_seconds() -> dict[str, Column]:
    """The five absolute phase durations in seconds, from the milestone seconds."""
    s = {m: F.col(f"{m}_s") for m in SNAPSHOT_MILESTONES}
    return {
        "asignacion": F.abs(s["asignado"] - s["iniciado"]),
        "total_novedades": F.abs(s["ultima_novedad"] - s["novedad"]),
        "recogida": F.abs(s["recogido"] - F.coalesce(s["ultima_novedad"], s["asignado"])),
        "entrega": F.abs(s["entregado"] - s["recogido"]),
        "cierre": F.abs(s["cerrado"] - s["entregado"]),
    }


def publish_milestones(folded: DataFrame) -> DataFrame:
    """Milestone seconds and durations turned into the snapshot's published columns.

    Times of day and durations are computed once in a first projection and
    formatted in a second, which keeps the generated code small.
    """
    durations = phase_seconds()
    staged = folded.select(
        "*", *[time_of_day(F.col(f"{m}_s")).alias(f"_tod_{m}") for m in SNAPSHOT_MILESTONES],
        *[durations[p].alias(f"_d_{p}") for p in PHASES])
    cols = [F.col("servicio_id")]
    for m in SNAPSHOT_MILESTONES:
        cols += [seconds_to_date(F.col(f"{m}_s")).alias(f"fecha_{m}"),
                 clock_of_day(F.col(f"_tod_{m}")).alias(f"hora_{m}")]
    cols += [duration_text(F.col(f"_d_{p}")).alias(f"tiempo_{p}") for p in PHASES]
    cols += [F.col("cantidad_novedades").cast("long").alias("cantidad_novedades")]
    return staged.select(*cols, *[c for c in folded.columns if c not in ("servicio_id", "cantidad_novedades")])


def service_milestones(servicio: DataFrame, estado_servicio: DataFrame) -> DataFrame:
    """Folded log of known services with their customer and courier, milestone seconds kept."""
    folded = fold_status_log(status_events(estado_servicio))
    services = servicio.select(F.col("id").alias("servicio_id"), "cliente_id", "mensajero_id", "sede_id")
    return publish_milestones(folded.join(services, "servicio_id"))


def snapshot_body(servicio: DataFrame, estado_servicio: DataFrame) -> DataFrame:
    """The log-only columns of the snapshot, one row per service (no keys)."""
    return service_milestones(servicio, estado_servicio).select(*SNAPSHOT_BODY)


def snapshot_lookups(milestones: DataFrame, dim_fecha: DataFrame, dim_cliente: DataFrame,
                     dim_mensajero: DataFrame, dim_hora: DataFrame) -> list[DataFrame]:
    """The snapshot rows after each of the four lookups: date, customer, courier, hour."""
    staged = milestones.withColumn("_hora_inicio", seconds_to_hour(F.col("iniciado_s")))
    steps = [staged]
    steps.append(dimension_lookup(steps[-1], dim_fecha, "fecha_iniciado", "fecha",
                                  "key_dim_fecha", broadcast=True))
    steps.append(dimension_lookup(steps[-1], dim_cliente, "cliente_id", "cliente_id",
                                  "key_dim_cliente"))
    steps.append(dimension_lookup(steps[-1], dim_mensajero, "mensajero_id", "mensajero_id",
                                  "key_dim_mensajero"))
    steps.append(dimension_lookup(steps[-1], dim_hora, "_hora_inicio", "hora", "key_dim_hora",
                                  broadcast=True))
    return steps


def fact_snapshot(servicio: DataFrame, estado_servicio: DataFrame, dim_fecha: DataFrame,
                  dim_cliente: DataFrame, dim_mensajero: DataFrame, dim_hora: DataFrame,
                  load_date=None, numbered: bool = True) -> DataFrame:
    """The accumulating snapshot ``hecho_entrega_acumulado``.

    Date and hour keys come from the started milestone; customer and courier
    keys from the service row; a miss gives a NULL key. The schema is fixed even
    when no service qualifies.
    """
    looked_up = snapshot_lookups(service_milestones(servicio, estado_servicio),
                                 dim_fecha, dim_cliente, dim_mensajero, dim_hora)[-1]
    rows = looked_up.select(*SNAPSHOT_COLUMNS[1:-1])
    keyed = (surrogate_keys(rows, "key_hecho_entrega_acumulado", ["servicio_id"]) if numbered
             else without_key(rows, "key_hecho_entrega_acumulado"))
    return keyed.withColumn("saved", load_date_column(load_date)).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_BODY_SCHEMA = T.StructType(
    [T.StructField("servicio_id", T.LongType())]
    + [T.StructField(c, T.DateType() if c.startswith("fecha_") else T.StringType())
       for m in SNAPSHOT_MILESTONES for c in (f"fecha_{m}", f"hora_{m}")]
    + [T.StructField(f"tiempo_{p}", T.StringType()) for p in PHASES]
    + [T.StructField("cantidad_novedades", T.LongType())])
