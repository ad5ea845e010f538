"""Business reports over the courier warehouse.

Every report aggregates the fact by its dimension keys first (partial
aggregation before the shuffle, so a hot customer or incident collapses map-side)
and only then joins the dimensions, which then see one row per key instead of
one per service. Windows run on those aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.functions.clock import event_seconds, nonzero_seconds
from estrella.functions.labels import month_name, weekday_name
from estrella.functions.numeric import percent, round_ratio, share_text
from estrella.operators.analytics import exact_percentile, total_over, upper_fence_trim
from estrella.plans.model import REPORT_PHASES


def _count_by(fact: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def monthly_demand(fact_daily: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Services per month and each month's share of its year, in calendar order."""
    per_day = _count_by(fact_daily, ["key_dim_fecha"])
    per_month = (per_day.join(dim_fecha.select("key_dim_fecha", "anio", "mes"), "key_dim_fecha")
                 .groupBy("anio", "mes").agg(F.sum("n").alias("total_servicios")))
    return (per_month.select(
        F.col("anio").cast("int").alias("anio"), month_name(F.col("mes")).alias("mes"),
        F.col("total_servicios").cast("long").alias("total_servicios"),
        share_text(F.col("total_servicios"), total_over("total_servicios", ["anio"]))
        .alias("porcentaje_anual"), F.col("mes").alias("_m"))
        .orderBy("anio", "_m").drop("_m"))


def weekday_demand(fact_daily: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Services per weekday, share of all, and mean daily count measure; Monday first."""
    per_day = fact_daily.groupBy("key_dim_fecha").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cantidad_servicios_dia").alias("m"))
    per_wd = (per_day.join(dim_fecha.select("key_dim_fecha", "dia_semana"), "key_dim_fecha")
              .groupBy("dia_semana").agg(F.sum("n").alias("total_servicios"),
                                          F.sum("m").alias("medida")))
    return (per_wd.select(
        weekday_name(F.col("dia_semana")).alias("dia"),
        F.col("total_servicios").cast("long").alias("total_servicios"),
        share_text(F.col("total_servicios"), total_over("total_servicios")).alias("porcentaje_total"),
        round_ratio(F.col("medida"), F.col("total_servicios")).alias("promedio_servicios_por_dia"),
        F.col("dia_semana").alias("_d"))
        .orderBy("_d").drop("_d"))


def hourly_load(fact_hourly: DataFrame, dim_hora: DataFrame) -> DataFrame:
    """Services per start hour with its period and share of all; busiest first."""
    per_key = _count_by(fact_hourly, ["key_dim_hora"])
    per_hour = (per_key.join(dim_hora.select("key_dim_hora", "hora", "periodo_dia"), "key_dim_hora")
                .groupBy("hora", "periodo_dia").agg(F.sum("n").alias("total_servicios")))
    return (per_hour.select(
        F.col("hora").cast("int").alias("hora"), "periodo_dia",
        F.col("total_servicios").cast("long").alias("total_servicios"),
        share_text(F.col("total_servicios"), total_over("total_servicios")).alias("porcentaje_servicios"))
        .orderBy(F.desc("total_servicios"), "hora"))


def customer_monthly(fact_hourly: DataFrame, dim_fecha: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Services per customer and month, by customer, year and month."""
    per_key = _count_by(fact_hourly, ["key_dim_cliente", "key_dim_fecha"])
    rows = (per_key.join(F.broadcast(dim_fecha.select("key_dim_fecha", "anio", "mes")), "key_dim_fecha")
            .join(dim_cliente.select("key_dim_cliente", "cliente_id", "nombre"), "key_dim_cliente")
            .groupBy("cliente_id", "nombre", "anio", "mes").agg(F.sum("n").alias("total_servicios")))
    return (rows.select("cliente_id", F.col("nombre").alias("nombre_cliente"),
                        F.col("anio").cast("int").alias("anio"), month_name(F.col("mes")).alias("mes"),
                        F.col("total_servicios").cast("long").alias("total_servicios"),
                        F.col("mes").alias("_m"))
            .orderBy("cliente_id", "anio", "_m").drop("_m"))


_SCORE_PHASES = ["asignacion", "recogida", "entrega", "cierre"]


def courier_scorecard(snapshot: DataFrame, dim_mensajero: DataFrame) -> DataFrame:
    """Per courier: volume, mean minutes of four phases without zeros, incidents, closures."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for p in _SCORE_PHASES:
        secs = nonzero_seconds(F.col(f"tiempo_{p}"))
        aggs += [F.sum(secs).alias(f"s_{p}"), F.count(secs).alias(f"c_{p}")]
    aggs += [F.count_if(F.col("cantidad_novedades") > 0).alias("inc"),
             F.count_if(F.col("fecha_cerrado").isNotNull()).alias("closed")]
    per_key = snapshot.groupBy("key_dim_mensajero").agg(*aggs)
    joined = per_key.join(dim_mensajero.select("key_dim_mensajero", "mensajero_id"), "key_dim_mensajero")
    sums = [F.sum(c).alias(c) for c in per_key.columns if c != "key_dim_mensajero"]
    per_courier = joined.groupBy("mensajero_id").agg(*sums)
    means = [F.try_divide(F.col(f"s_{p}").cast("double"), (F.col(f"c_{p}") * 60).cast("double"))
             .alias(f"promedio_minutos_{p}") for p in _SCORE_PHASES]
    return (per_courier.select(
        "mensajero_id", F.col("total").cast("long").alias("total_servicios"), *means,
        F.col("inc").cast("long").alias("servicios_con_novedades"),
        F.col("closed").cast("long").alias("servicios_completados"),
        percent(F.col("closed"), F.col("total")).alias("porcentaje_completados"))
        .orderBy(F.desc("total_servicios"), "mensajero_id"))


def _top_branch(fact_hourly: DataFrame, dim_cliente: DataFrame, dim_sede: DataFrame) -> DataFrame:
    per_key = _count_by(fact_hourly, ["key_dim_cliente", "key_dim_sede"])
    rows = (per_key.join(dim_cliente.select("key_dim_cliente", "cliente_id", "nombre"), "key_dim_cliente")
            .join(dim_sede.select("key_dim_sede", "sede_id", "nombre_sede"), "key_dim_sede")
            .groupBy("cliente_id", "nombre", "sede_id", "nombre_sede")
            .agg(F.sum("n").alias("servicios_en_sede")))
    # Sums and maxima are aggregated in part before they meet, so a customer with very many branches is no burden.
    best = rows.groupBy("cliente_id").agg(F.sum("servicios_en_sede").alias("total_servicios_cliente"),
                                          F.max("servicios_en_sede").alias("servicios_en_sede"))
    top = rows.join(best, (rows["cliente_id"].eqNullSafe(best["cliente_id"]))
                    & (rows["servicios_en_sede"] == best["servicios_en_sede"])).select(rows["*"], "total_servicios_cliente")
    return (top.select(
        "cliente_id", F.col("nombre").alias("nombre_cliente"), "sede_id", "nombre_sede",
        F.col("servicios_en_sede").cast("long").alias("servicios_en_sede"),
        F.col("total_servicios_cliente").cast("long").alias("total_servicios_cliente"),
        share_text(F.col("servicios_en_sede"), F.col("total_servicios_cliente")).alias("porcentaje_del_total"))
        .orderBy(F.desc("servicios_en_sede"), "cliente_id", "sede_id"))


def top_branch_per_customer(fact_hourly: DataFrame, dim_cliente: DataFrame, dim_sede: DataFrame) -> DataFrame:
    """Each customer's busiest branch (ties kept) and its share of the customer's services."""
    return _top_branch(fact_hourly, dim_cliente, dim_sede)


def cycle_time(snapshot: DataFrame) -> DataFrame:
    """Closed services and their signed start-to-close time: mean, min and max."""
    closed = snapshot.where(F.col("fecha_cerrado").isNotNull())
    gap = (event_seconds(F.col("fecha_cerrado"), F.col("hora_cerrado"))
           - event_seconds(F.col("fecha_iniciado"), F.col("hora_iniciado")))
    stats = closed.agg(F.count(F.lit(1)).alias("n"), F.sum(gap).alias("s"), F.count(gap).alias("c"),
                       F.min(gap).alias("lo"), F.max(gap).alias("hi"))
    return stats.select(
        F.col("n").cast("long").alias("total_servicios_completados"),
        round_ratio(F.col("s"), F.col("c") * 60).alias("promedio_minutos"),
        round_ratio(F.col("s"), F.col("c") * 3600).alias("promedio_horas"),
        round_ratio(F.col("s"), F.col("c") * 86400).alias("promedio_dias"),
        round_ratio(F.col("lo"), F.lit(3600)).alias("min_horas"),
        round_ratio(F.col("hi"), F.lit(3600)).alias("max_horas"))


def phase_bottleneck(snapshot: DataFrame) -> DataFrame:
    """Four phases with count, mean, min, max and median of non-zero minutes; slowest first.

    One scan and one global aggregation compute all four phases; the result is
    reshaped into four rows, so an empty phase still has its row.
    """
    aggs = []
    for p, _ in REPORT_PHASES:
        secs = nonzero_seconds(F.col(f"tiempo_{p}"))
        aggs += [F.count(secs).alias(f"c_{p}"), F.sum(secs).alias(f"s_{p}"),
                 F.min(secs).alias(f"lo_{p}"), F.max(secs).alias(f"hi_{p}"),
                 exact_percentile(secs, 0.5).alias(f"md_{p}")]
    stats = snapshot.agg(*aggs)
    dec = "decimal(10,2)"
    rows = F.array(*[F.struct(
        F.lit(label).alias("fase"),
        F.col(f"c_{p}").cast("long").alias("servicios_con_tiempo"),
        round_ratio(F.col(f"s_{p}"), F.col(f"c_{p}") * 60, 2, dec).alias("promedio_minutos"),
        round_ratio(F.col(f"s_{p}"), F.col(f"c_{p}") * 3600, 2, dec).alias("promedio_horas"),
        round_ratio(F.col(f"lo_{p}"), F.lit(60), 2, dec).alias("min_minutos"),
        round_ratio(F.col(f"hi_{p}"), F.lit(60), 2, dec).alias("max_minutos"),
        round_ratio((F.col(f"md_{p}") * 2).cast("long"), F.lit(120), 2, dec).alias("mediana_minutos"))
        for p, label in REPORT_PHASES])
    return (stats.select(F.inline(rows))
            .orderBy(F.col("promedio_minutos").desc_nulls_first(), "fase"))


def incident_frequency(fact_incident: DataFrame, dim_novedad: DataFrame) -> DataFrame:
    """Fact rows per exact incident description; most frequent first."""
    per_key = _count_by(fact_incident, ["key_dim_novedad"])
    rows = (per_key.join(dim_novedad.select("key_dim_novedad", "descripcion"), "key_dim_novedad")
            .groupBy("descripcion").agg(F.sum("n").alias("cantidad_presentaciones")))
    return (rows.select(F.col("descripcion").alias("novedad"),
                        F.col("cantidad_presentaciones").cast("long").alias("cantidad_presentaciones"))
            .orderBy(F.desc("cantidad_presentaciones"), F.asc_nulls_first("novedad")))


def customer_branch_volume(fact_daily: DataFrame, dim_cliente: DataFrame, dim_sede: DataFrame) -> DataFrame:
    """Daily-fact services per customer name and branch name; largest first."""
    per_key = _count_by(fact_daily, ["key_dim_cliente", "key_dim_sede"])
    rows = (per_key.join(dim_cliente.select("key_dim_cliente", F.col("nombre").alias("nombre_cliente")),
                         "key_dim_cliente")
            .join(dim_sede.select("key_dim_sede", "nombre_sede"), "key_dim_sede")
            .groupBy("nombre_cliente", "nombre_sede").agg(F.sum("n").alias("total_servicios")))
    return (rows.select("nombre_cliente", "nombre_sede",
                        F.col("total_servicios").cast("long").alias("total_servicios"))
            .orderBy(F.desc("total_servicios"), F.asc_nulls_first("nombre_cliente"),
                     F.asc_nulls_first("nombre_sede")))


INCIDENT_GROUPS = ["Con Novedades", "Sin Novedades"]


def incident_impact_iqr(snapshot: DataFrame) -> DataFrame:
    """Total phase hours of services with and without incidents, high outliers trimmed.

    Per group the upper fence is Q3 + 1.5 (Q3 - Q1) on whole seconds; there is
    no lower fence. Only services with a non-zero assignment time take part.
    """
    rows = snapshot.where(F.col("tiempo_asignacion") != F.lit("00:00:00"))
    total = sum((F.coalesce(nonzero_seconds(F.col(f"tiempo_{p}")), F.lit(0).cast("long"))
                 for p, _ in REPORT_PHASES), F.lit(0).cast("long"))
    group = F.when(F.col("cantidad_novedades") > 0, F.lit(INCIDENT_GROUPS[0])).otherwise(F.lit(INCIDENT_GROUPS[1]))
    values = rows.select(total.alias("total_s"), "cantidad_novedades")
    kept = upper_fence_trim(values, group, "total_s", 1.5, labels=INCIDENT_GROUPS)
    stats = kept.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_s").alias("s"), F.min("total_s").alias("lo"),
        F.max("total_s").alias("hi"), exact_percentile(F.col("total_s"), 0.5).alias("md"))
    return (stats.select(
        F.col("_group").alias("tipo_servicio"), F.col("n").cast("long").alias("total_servicios"),
        round_ratio(F.col("s"), F.col("n") * 3600).alias("promedio_horas"),
        round_ratio(F.col("lo"), F.lit(3600)).alias("min_horas"),
        round_ratio(F.col("hi"), F.lit(3600)).alias("max_horas"),
        round_ratio((F.col("md") * 2).cast("long"), F.lit(7200)).alias("mediana"))
        .orderBy("tipo_servicio"))


def weekday_reconciliation(fact_daily: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Loaded daily-fact rows per weekday number, ascending."""
    per_day = _count_by(fact_daily, ["key_dim_fecha"])
    rows = (per_day.join(dim_fecha.select("key_dim_fecha", "dia_semana"), "key_dim_fecha")
            .groupBy("dia_semana").agg(F.sum("n").alias("total_servicios")))
    return (rows.select(F.col("dia_semana").cast("int").alias("dia_semana"),
                        F.col("total_servicios").cast("long").alias("total_servicios"))
            .orderBy("dia_semana"))
