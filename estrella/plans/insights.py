"""Further analyses of the courier service: demand, staffing, timing and incidents.

They build on the same lifecycle fold as the snapshot (``service_milestones``:
one row per known service with the epoch seconds of each milestone) or on the
published snapshot, and follow the same rules: aggregate by key before joining,
windows only over aggregated or calendar-sized rows, exact percentiles over
whole seconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.functions.clock import (event_seconds, nonzero_seconds, seconds_of_timestamp,
                                      seconds_to_date, seconds_to_hour)
from estrella.functions.numeric import percent
from estrella.functions.text import normalize_description
from estrella.operators.analytics import exact_percentile
from estrella.operators.lifecycle import fold_milestones
from estrella.operators.sequence import with_next
from estrella.plans.checks import timed_log_rows
from estrella.plans.model import CALENDAR_END, CALENDAR_START, LIFECYCLE_CODES

PHASE_NAMES = ["asignacion", "recogida", "entrega", "cierre"]


def _month_number(d: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    return F.year(d) * 12 + F.month(d) - 1


def _year_month(secs: Column) -> list[Column]:
    d = seconds_to_date(secs)
    return [F.year(d).alias("anio"), F.month(d).alias("mes")]


def courier_active_monthly(spark: SparkSession, mensajero: DataFrame,
                           start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """Couriers employed in each calendar month, zeros included.

    Each courier expands to the (at most calendar-long) range of months it
    counts in, so the work is linear in couriers; no pairs are formed.
    """
    first_m = start.year * 12 + start.month - 1
    last_m = end.year * 12 + end.month - 1
    valid = mensajero.where(F.col("fecha_entrada").isNotNull() & (
        F.col("fecha_salida").isNull() | (F.col("fecha_salida") >= F.col("fecha_entrada"))))
    lo = F.greatest(_month_number(F.col("fecha_entrada")), F.lit(first_m))
    hi = F.least(F.coalesce(_month_number(F.col("fecha_salida")), F.lit(last_m)), F.lit(last_m))
    months = (valid.select(lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
              .select(F.explode(F.sequence("lo", "hi")).alias("m"))
              .groupBy("m").agg(F.count(F.lit(1)).alias("mensajeros")))
    calendar = spark.range(first_m, last_m + 1, numPartitions=1).select(F.col("id").cast("int").alias("m"))
    return (calendar.join(months, "m", "left")
            .select(F.floor(F.col("m") / 12).cast("int").alias("anio"),
                    (F.col("m") % 12 + 1).cast("int").alias("mes"),
                    F.coalesce("mensajeros", F.lit(0)).cast("long").alias("mensajeros"))
            .orderBy("anio", "mes"))


def city_monthly_demand(milestones: DataFrame, cliente: DataFrame, ciudad: DataFrame,
                        departamento: DataFrame) -> DataFrame:
    """Services started per customer city and month, with the city's department."""
    started = milestones.where(F.col("iniciado_s").isNotNull())
    per_customer = (started.select("cliente_id", *_year_month(F.col("iniciado_s")))
                    .groupBy("cliente_id", "anio", "mes").agg(F.count(F.lit(1)).alias("n")))
    cities = (ciudad.select(F.col("ciudad_id").alias("_cid"), F.col("nombre").alias("ciudad"),
                            F.col("departamento_id").alias("_did"))
              .join(departamento.select(F.col("departamento_id").alias("_did"),
                                        F.col("nombre").alias("departamento")), "_did", "left"))
    with_city = (per_customer.join(cliente.select("cliente_id", F.col("ciudad_id").alias("_ccid")),
                                   "cliente_id", "left")
                 .join(cities, F.col("_ccid") == F.col("_cid"), "left"))
    return (with_city.groupBy(F.col("_cid").alias("ciudad_id"), "ciudad", "departamento", "anio", "mes")
            .agg(F.sum("n").cast("long").alias("servicios"))
            .select("ciudad_id", "ciudad", "departamento", F.col("anio").cast("int").alias("anio"),
                    F.col("mes").cast("int").alias("mes"), "servicios")
            .orderBy(F.asc_nulls_first("ciudad_id"), "anio", "mes"))


def _signed_cycle_seconds() -> Column:
    return (event_seconds(F.col("fecha_cerrado"), F.col("hora_cerrado"))
            - event_seconds(F.col("fecha_iniciado"), F.col("hora_iniciado")))


def customer_type_cycle_time(snapshot: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Closed, started services per customer type: mean and median signed hours."""
    rows = (snapshot.where(F.col("fecha_iniciado").isNotNull() & F.col("fecha_cerrado").isNotNull())
            .groupBy("key_dim_cliente", _signed_cycle_seconds().alias("g"))
            .agg(F.count(F.lit(1)).alias("w")))
    typed = rows.join(dim_cliente.select("key_dim_cliente", "tipo_cliente"), "key_dim_cliente", "left")
    return (typed.groupBy("tipo_cliente").agg(
        F.sum("w").cast("long").alias("servicios_cerrados"),
        (F.sum(F.col("g") * F.col("w")) / F.sum("w") / 3600).alias("promedio_horas"),
        (F.percentile(F.col("g"), F.lit(0.5), F.col("w")) / 3600).alias("mediana_horas"))
        .orderBy(F.asc_nulls_first("tipo_cliente")))


def _phase_values(df: DataFrame) -> DataFrame:
    """Rows of ``df`` in long form: one per phase with a non-zero duration ``v`` (seconds)."""
    phases = F.array(*[F.struct(F.lit(p).alias("fase"), nonzero_seconds(F.col(f"tiempo_{p}")).alias("v"))
                       for p in PHASE_NAMES])
    keep = [c for c in df.columns if not c.startswith("tiempo_")]
    return (df.select(*keep, F.explode(phases).alias("_p"))
            .select(*keep, "_p.fase", "_p.v").where(F.col("v").isNotNull()))


def phase_percentiles_monthly(snapshot: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles of each phase per start month."""
    started = snapshot.where(F.col("fecha_iniciado").isNotNull()).select(
        F.year("fecha_iniciado").alias("anio"), F.month("fecha_iniciado").alias("mes"),
        *[f"tiempo_{p}" for p in PHASE_NAMES])
    stats = _phase_values(started).groupBy("anio", "mes", "fase").agg(
        F.count(F.lit(1)).alias("servicios"), exact_percentile(F.col("v"), [0.5, 0.9, 0.99]).alias("_q"))
    return stats.select(F.col("anio").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes"),
                        "fase", "servicios", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")).orderBy("anio", "mes", "fase")


def phase_quantiles_approx(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each phase over all services.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy its rank error is at most 1/10000 of the count.
    """
    stats = _phase_values(snapshot.select(*[f"tiempo_{p}" for p in PHASE_NAMES])).groupBy("fase").agg(
        F.count(F.lit(1)).alias("servicios"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    names = F.array(*[F.lit(p) for p in PHASE_NAMES])
    base = snapshot.sparkSession.range(1).select(F.explode(names).alias("fase"))
    return (base.join(stats, "fase", "left")
            .select("fase", F.coalesce("servicios", F.lit(0)).cast("long").alias("servicios"),
                    F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99"))
            .orderBy(F.array_position(names, F.col("fase"))))


def assignment_time_by_hour(snapshot: DataFrame) -> DataFrame:
    """Waiting time for a courier by hour of the request: count, mean and median minutes."""
    secs = nonzero_seconds(F.col("tiempo_asignacion"))
    rows = snapshot.where(F.col("hora_iniciado").isNotNull()).select(
        F.substring("hora_iniciado", 1, 2).cast("int").alias("hora"), secs.alias("v")).where(
        F.col("v").isNotNull())
    return (rows.groupBy("hora").agg(F.count(F.lit(1)).alias("servicios"),
                                      (F.avg("v") / 60).alias("promedio_minutos"),
                                      (exact_percentile(F.col("v"), 0.5) / 60).alias("mediana_minutos"))
            .orderBy("hora"))


def monthly_growth(spark: SparkSession, milestones: DataFrame) -> DataFrame:
    """Services started per month over the whole span, zeros included, against the month before."""
    per_month = (milestones.where(F.col("iniciado_s").isNotNull())
                 .select(_month_number(seconds_to_date(F.col("iniciado_s"))).alias("m"))
                 .groupBy("m").agg(F.count(F.lit(1)).alias("servicios")))
    span = per_month.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("m"))
    filled = months.join(per_month, "m", "left").select(
        "m", F.coalesce("servicios", F.lit(0)).cast("long").alias("servicios"))
    prev = F.lag("servicios").over(Window.orderBy("m"))
    return (filled.select(
        F.floor(F.col("m") / 12).cast("int").alias("anio"), (F.col("m") % 12 + 1).cast("int").alias("mes"),
        "servicios", prev.alias("anterior"))
        .withColumn("variacion_pct", F.when(F.col("anterior") != 0, (F.col("servicios") - F.col("anterior"))
                                            * 100.0 / F.col("anterior")))
        .orderBy("anio", "mes"))


def city_courier_performance(snapshot: DataFrame, dim_mensajero: DataFrame) -> DataFrame:
    """Per courier operating city: services, couriers, mean delivery minutes, percent closed."""
    secs = nonzero_seconds(F.col("tiempo_entrega"))
    per_key = snapshot.groupBy("key_dim_mensajero").agg(
        F.count(F.lit(1)).alias("n"), F.sum(secs).alias("s"), F.count(secs).alias("c"),
        F.count(F.col("fecha_cerrado")).alias("closed"))
    joined = per_key.join(dim_mensajero.select("key_dim_mensajero", "mensajero_id", "ciudad_operacion"),
                          "key_dim_mensajero")
    per_city = joined.groupBy("ciudad_operacion").agg(
        F.sum("n").alias("n"), F.count_distinct("mensajero_id").alias("mensajeros"), F.sum("s").alias("s"),
        F.sum("c").alias("c"), F.sum("closed").alias("closed"))
    return (per_city.select(
        "ciudad_operacion", F.col("n").cast("long").alias("servicios"),
        F.col("mensajeros").cast("long").alias("mensajeros"),
        F.try_divide(F.col("s").cast("double"), (F.col("c") * 60).cast("double")).alias("promedio_minutos_entrega"),
        percent(F.col("closed"), F.col("n")).alias("porcentaje_cerrados"))
        .orderBy(F.desc("servicios"), "ciudad_operacion"))


EVENT_TYPES = ["view", "click", "signup", "purchase", "error"]


def events_milestone_pivot(events: DataFrame) -> DataFrame:
    """The lifecycle fold on a generic event table: first time of each type per user."""
    rows = events.where(F.col("user_id").isNotNull())
    folded = fold_milestones(
        rows, "user_id", "event_type", "ts", first_of={f"primer_{t}": t for t in EVENT_TYPES},
        extra=[F.max("ts").alias("ultimo_evento"), F.count(F.lit(1)).alias("eventos"),
               F.count_if(F.col("event_type") == F.lit("error")).alias("errores")])
    gap = F.abs(seconds_of_timestamp(F.col("primer_purchase")) - seconds_of_timestamp(F.col("primer_signup")))
    return folded.select("user_id", *[f"primer_{t}" for t in EVENT_TYPES], "ultimo_evento",
                         F.col("eventos").cast("long").alias("eventos"),
                         F.col("errores").cast("long").alias("errores"),
                         gap.alias("segundos_signup_compra")).orderBy("user_id")


def incident_frequency_normalized(novedad_servicio: DataFrame) -> DataFrame:
    """Incidents per normalised description; case, blanks and accent encoding do not split groups."""
    rows = novedad_servicio.select(normalize_description(F.col("descripcion")).alias("novedad"), "servicio_id")
    return (rows.where(F.col("novedad").isNotNull() & (F.col("novedad") != ""))
            .groupBy("novedad").agg(F.count(F.lit(1)).alias("cantidad"),
                                    F.count_distinct("servicio_id").alias("servicios"))
            .orderBy(F.desc("cantidad"), "novedad"))


def courier_daily_workload(milestones: DataFrame, novedad_servicio: DataFrame) -> DataFrame:
    """Per courier and day: services started, services delivered and incidents reported."""
    svc = milestones.where(F.col("mensajero_id").isNotNull())
    started = svc.where(F.col("iniciado_s").isNotNull()).select(
        "mensajero_id", seconds_to_date(F.col("iniciado_s")).alias("fecha"), F.lit(1).alias("k"))
    delivered = svc.where(F.col("entregado_s").isNotNull()).select(
        "mensajero_id", seconds_to_date(F.col("entregado_s")).alias("fecha"), F.lit(2).alias("k"))
    incidents = novedad_servicio.where(F.col("mensajero_id").isNotNull()).select(
        "mensajero_id", F.to_date("fecha_novedad").alias("fecha"), F.lit(3).alias("k"))
    events = started.unionByName(delivered).unionByName(incidents)
    return (events.groupBy("mensajero_id", "fecha").agg(
        F.count_if(F.col("k") == 1).alias("iniciados"), F.count_if(F.col("k") == 2).alias("entregados"),
        F.count_if(F.col("k") == 3).alias("novedades"))
        .orderBy("mensajero_id", "fecha"))


def open_backlog_daily(spark: SparkSession, milestones: DataFrame, start: _dt.date = CALENDAR_START,
                       end: _dt.date = CALENDAR_END) -> DataFrame:
    """Services started but not closed at the end of each calendar day (a sweep over day deltas).

    A service is open on day d when start <= d < close. Each service adds +1 on
    its (calendar-clamped) start day and -1 on its close day; a running sum
    over the calendar-sized delta table gives the backlog.
    """
    s = seconds_to_date(F.col("iniciado_s"))
    c = seconds_to_date(F.col("cerrado_s"))
    first = F.greatest(s, F.lit(start))
    rows = milestones.where(F.col("iniciado_s").isNotNull()).select(first.alias("a"), c.alias("b")).where(
        (F.col("a") <= F.lit(end)) & (F.col("b").isNull() | (F.col("b") > F.col("a"))))
    deltas = rows.select(F.explode(F.array(
        F.struct(F.col("a").alias("fecha"), F.lit(1).alias("d")),
        F.struct(F.col("b").alias("fecha"), F.lit(-1).alias("d")))).alias("_e")).select("_e.*")
    per_day = (deltas.where(F.col("fecha").isNotNull() & (F.col("fecha") <= F.lit(end)))
               .groupBy("fecha").agg(F.sum("d").alias("d")))
    calendar = spark.sql(f"SELECT explode(sequence(DATE'{start.isoformat()}', DATE'{end.isoformat()}', "
                         "INTERVAL 1 DAY)) AS fecha")
    running = F.sum(F.coalesce("d", F.lit(0))).over(
        Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (calendar.join(per_day, "fecha", "left")
            .select("fecha", running.cast("long").alias("abiertos")).orderBy("fecha"))


def status_dwell_time(estado_servicio: DataFrame, servicio: DataFrame) -> DataFrame:
    """Per status code, time until the service's next logged status: count, mean, median seconds."""
    rows = (timed_log_rows(estado_servicio).where(F.col("estado_id").isin(list(LIFECYCLE_CODES)))
            .join(servicio.select(F.col("id").alias("servicio_id")), "servicio_id", "left_semi")
            .select("servicio_id", "ts_s", "id", "estado_id"))
    paired = with_next(rows, "servicio_id", ["ts_s", "id"], ["ts_s"])
    gaps = paired.where(F.col("next_ts_s").isNotNull()).select(
        "estado_id", (F.col("next_ts_s") - F.col("ts_s")).alias("g"))
    return (gaps.groupBy("estado_id").agg(F.count(F.lit(1)).alias("transiciones"),
                                          F.avg("g").alias("promedio_segundos"),
                                          exact_percentile(F.col("g"), 0.5).alias("mediana_segundos"))
            .orderBy("estado_id"))


def courier_incident_rate(mensajero: DataFrame, servicio: DataFrame, novedad_servicio: DataFrame) -> DataFrame:
    """Per courier: services assigned, incidents reported and incidents per service."""
    svc = servicio.groupBy(F.col("mensajero_id").alias("id")).agg(F.count(F.lit(1)).alias("servicios"))
    inc = novedad_servicio.groupBy(F.col("mensajero_id").alias("id")).agg(F.count(F.lit(1)).alias("novedades"))
    rows = mensajero.select("id").join(svc, "id", "left").join(inc, "id", "left")
    s = F.coalesce("servicios", F.lit(0)).cast("long")
    n = F.coalesce("novedades", F.lit(0)).cast("long")
    return (rows.select(F.col("id").alias("mensajero_id"), s.alias("servicios"), n.alias("novedades"),
                        F.when(s > 0, n / s).alias("tasa")).orderBy("mensajero_id"))


def branch_weekday_hour_load(milestones: DataFrame) -> DataFrame:
    """Services started per own branch, weekday (Monday 0) and hour of day."""
    rows = milestones.where(F.col("iniciado_s").isNotNull() & F.col("sede_id").isNotNull())
    return (rows.groupBy("sede_id", F.weekday(seconds_to_date(F.col("iniciado_s"))).alias("dia_semana"),
                         seconds_to_hour(F.col("iniciado_s")).alias("hora"))
            .agg(F.count(F.lit(1)).alias("servicios")).orderBy("sede_id", "dia_semana", "hora"))


def incident_type_monthly(novedad_servicio: DataFrame) -> DataFrame:
    """Incidents per type and month, with the number of distinct services affected."""
    return (novedad_servicio.groupBy("tipo_novedad_id", F.year("fecha_novedad").alias("anio"),
                                     F.month("fecha_novedad").alias("mes"))
            .agg(F.count(F.lit(1)).alias("incidentes"), F.count_distinct("servicio_id").alias("servicios"))
            .orderBy(F.asc_nulls_first("tipo_novedad_id"), "anio", "mes"))


def service_funnel_monthly(snapshot: DataFrame) -> DataFrame:
    """Per start month: services started and how many reached each later milestone."""
    rows = snapshot.where(F.col("fecha_iniciado").isNotNull())
    return (rows.groupBy(F.year("fecha_iniciado").alias("anio"), F.month("fecha_iniciado").alias("mes"))
            .agg(F.count(F.lit(1)).alias("iniciados"), F.count("fecha_asignado").alias("asignados"),
                 F.count("fecha_recogido").alias("recogidos"), F.count("fecha_entregado").alias("entregados"),
                 F.count("fecha_cerrado").alias("cerrados"),
                 F.count_if(F.col("cantidad_novedades") > 0).alias("con_novedad"))
            .orderBy("anio", "mes"))


def courier_distinct_customers_approx(servicio: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per courier: exact services and an approximate count of distinct customers (HyperLogLog++)."""
    return (servicio.where(F.col("mensajero_id").isNotNull()).groupBy("mensajero_id")
            .agg(F.count(F.lit(1)).alias("servicios"),
                 F.approx_count_distinct("cliente_id", rsd).alias("clientes_aprox"))
            .orderBy("mensajero_id"))


def daily_distinct_services_approx(estado_servicio: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per event date: exact log rows and an approximate count of distinct services."""
    return (estado_servicio.where(F.col("fecha").isNotNull()).groupBy("fecha")
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.approx_count_distinct("servicio_id", rsd).alias("servicios_aprox"))
            .orderBy("fecha"))


def customer_churn_monthly(milestones: DataFrame) -> DataFrame:
    """Customers whose started services fall to zero in a month after a month with services.

    One row per lapse: the first month without services, the services of the
    month before, how many months the gap lasts (up to the last month of the
    data when the customer never comes back) and whether the customer came back.
    A month after the last month of the data is not a lapse. Services are first
    counted per customer and month, so the window that finds a customer's next
    active month runs over at most one row per month, however busy the customer.
    """
    started = milestones.where(F.col("cliente_id").isNotNull() & F.col("iniciado_s").isNotNull())
    per_month = (started.select("cliente_id", _month_number(seconds_to_date(F.col("iniciado_s"))).alias("m"))
                 .groupBy("cliente_id", "m").agg(F.count(F.lit(1)).alias("servicios")))
    last = per_month.agg(F.max("m")).scalar()
    following = F.lead("m").over(Window.partitionBy("cliente_id").orderBy("m"))
    lapses = (per_month.withColumn("_next", following)
              .where((F.col("m") < last) & (F.col("_next").isNull() | (F.col("_next") > F.col("m") + 1))))
    idle = F.col("m") + 1
    return (lapses.select(
        "cliente_id", F.floor(idle / 12).cast("int").alias("anio"), (idle % 12 + 1).cast("int").alias("mes"),
        F.col("servicios").cast("long").alias("servicios_mes_anterior"),
        (F.coalesce(F.col("_next"), last + 1) - idle).cast("int").alias("meses_sin_servicios"),
        F.col("_next").isNotNull().alias("regresa"))
        .orderBy("anio", "mes", "cliente_id"))


def courier_tenure_performance(milestones: DataFrame, mensajero: DataFrame) -> DataFrame:
    """Assignment and delivery times by the courier's months of service.

    A service's tenure is the number of calendar months from the month its
    courier entered to the month the service started (0 is the entry month).
    Services with no courier, no known entry date or a start before the entry
    date are left out, as are zero and missing durations from the means. A
    courier listed twice counts from its earliest entry date. Services are first
    summed per courier and start day, so the join to the couriers carries one
    row per courier and day, however busy a courier is.
    """
    asg = nonzero_seconds(F.col("tiempo_asignacion"))
    dlv = nonzero_seconds(F.col("tiempo_entrega"))
    per_day = (milestones.where(F.col("mensajero_id").isNotNull() & F.col("iniciado_s").isNotNull())
               .groupBy("mensajero_id", seconds_to_date(F.col("iniciado_s")).alias("fecha"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(asg).alias("sa"), F.count(asg).alias("ca"),
                    F.sum(dlv).alias("sd"), F.count(dlv).alias("cd")))
    entry = (mensajero.where(F.col("fecha_entrada").isNotNull())
             .groupBy(F.col("id").alias("mensajero_id"))
             .agg(F.min(F.col("fecha_entrada").cast("date")).alias("_entrada")))
    joined = per_day.join(entry, "mensajero_id").where(F.col("fecha") >= F.col("_entrada"))
    tenure = _month_number(F.col("fecha")) - _month_number(F.col("_entrada"))
    per_tenure = joined.groupBy(tenure.alias("meses_antiguedad")).agg(
        F.count_distinct("mensajero_id").alias("mensajeros"), F.sum("n").alias("n"),
        F.sum("sa").alias("sa"), F.sum("ca").alias("ca"), F.sum("sd").alias("sd"), F.sum("cd").alias("cd"))

    def mean_minutes(total: str, count: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), (F.col(count) * 60).cast("double"))

    return (per_tenure.select(
        F.col("meses_antiguedad").cast("int").alias("meses_antiguedad"),
        F.col("mensajeros").cast("long").alias("mensajeros"), F.col("n").cast("long").alias("servicios"),
        mean_minutes("sa", "ca").alias("promedio_minutos_asignacion"),
        mean_minutes("sd", "cd").alias("promedio_minutos_entrega"))
        .orderBy("meses_antiguedad"))


DELIVERY_TARGET_SECONDS = 3600  # one hour from pick-up to delivery


def branch_sla_breaches_daily(milestones: DataFrame, sede: DataFrame,
                              target_seconds: int = DELIVERY_TARGET_SECONDS) -> DataFrame:
    """Per branch and delivery day: deliveries measured and those slower than the target.

    The branch is the one named on the service and the delivery phase runs from
    pick-up to delivery, dated by the delivery. Services with no branch or no
    measured delivery phase (missing or zero) are left out. Deliveries are
    counted per branch and day before the branch names are joined, and a branch
    listed twice takes its first name in sort order.
    """
    secs = nonzero_seconds(F.col("tiempo_entrega"))
    rows = (milestones.where(F.col("sede_id").isNotNull())
            .select("sede_id", F.col("fecha_entregado").alias("fecha"), secs.alias("s"))
            .where(F.col("s").isNotNull()))
    per_day = rows.groupBy("sede_id", "fecha").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("s") > F.lit(target_seconds)).alias("late"),
        F.max("s").alias("slowest"))
    names = sede.groupBy("sede_id").agg(F.min("nombre").alias("nombre_sede"))
    return (per_day.join(names, "sede_id", "left").select(
        "sede_id", "nombre_sede", "fecha", F.col("n").cast("long").alias("entregas"),
        F.col("late").cast("long").alias("incumplidas"),
        percent(F.col("late"), F.col("n")).alias("porcentaje_incumplidas"),
        (F.col("slowest") / 60.0).alias("maximo_minutos"))
        .orderBy("fecha", "sede_id"))
