"""Reference SQL (DuckDB dialect) stating what the courier jobs compute.

Each constant is one self-contained query over the ten source tables,
registered as views under their own names. The queries restate the definitions
in plain SQL, with a different shape from the Spark plans (``FILTER`` clauses,
``DISTINCT`` de-duplication, ``UNION ALL`` for the phase report), so the test
suite can compare the two. They are tests, not the implementation.
"""

from __future__ import annotations

TIME_OK = "'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?$'"
MONTHS = ("['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto',"
          "'Septiembre','Octubre','Noviembre','Diciembre']")
WEEKDAYS = "['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo']"


def round2(num: str, den: str, dtype: str = "DECIMAL(20,2)") -> str:
    """num/den rounded half away from zero to 2 places, exact on integers."""
    units = f"((200 * abs({num}) + abs({den})) // (2 * abs({den})))"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(sign({num}) * sign({den}) * {units} / 100.0 AS {dtype}) END")


def share(num: str, den: str) -> str:
    """Percent share text with two decimals, e.g. 12.50%."""
    h = f"((20000 * ({num}) + ({den})) // (2 * ({den})))"
    return f"printf('%d.%02d%%', {h} // 100, {h} % 100)"


def hms(secs: str) -> str:
    s = f"coalesce({secs}, 0)"
    return f"printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"


def text_secs(t: str) -> str:
    """Seconds of a published H+:MM:SS text, NULL for 00:00:00."""
    return (f"CASE WHEN {t} <> '00:00:00' THEN CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 "
            f"+ CAST(split_part({t}, ':', 2) AS BIGINT) * 60 + CAST(split_part({t}, ':', 3) AS BIGINT) END")


def ts_of(fecha: str, hora: str) -> str:
    return f"({fecha} + CAST({hora} AS TIME))"


DIMENSION_CTES = f"""
dim_fecha AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS key_dim_fecha, CAST(d AS DATE) AS fecha,
         CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
         CAST(day(d) AS INTEGER) AS dia, CAST(isodow(d) - 1 AS INTEGER) AS dia_semana,
         current_date AS saved
  FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
),
dim_hora AS (
  SELECT CAST(h + 1 AS BIGINT) AS key_dim_hora, CAST(h AS INTEGER) AS hora,
         CASE WHEN h < 6 THEN 'Madrugada' WHEN h < 12 THEN 'Mañana' WHEN h < 18 THEN 'Tarde'
              ELSE 'Noche' END AS periodo_dia, current_date AS saved
  FROM range(24) r(h)
),
dim_cliente AS (
  SELECT CAST(row_number() OVER (ORDER BY c.cliente_id) AS BIGINT) AS key_dim_cliente, c.cliente_id,
         c.nombre, c.nit_cliente, t.nombre AS tipo_cliente, c.sector, c.email, c.telefono,
         c.direccion, c.nombre_contacto, ci.nombre AS ciudad, current_date AS saved
  FROM cliente c LEFT JOIN tipo_cliente t ON t.tipo_cliente_id = c.tipo_cliente_id
  LEFT JOIN ciudad ci ON ci.ciudad_id = c.ciudad_id
),
dim_mensajero AS (
  SELECT CAST(row_number() OVER (ORDER BY m.id) AS BIGINT) AS key_dim_mensajero, m.id AS mensajero_id,
         m.fecha_entrada, m.fecha_salida,
         CASE WHEN ci.nombre IS NULL OR ci.nombre = '' THEN 'No especificado' ELSE ci.nombre END
           AS ciudad_operacion,
         m.activo, current_date AS saved
  FROM mensajero m LEFT JOIN ciudad ci ON ci.ciudad_id = m.ciudad_operacion_id
),
dim_sede AS (
  SELECT CAST(row_number() OVER (ORDER BY s.sede_id) AS BIGINT) AS key_dim_sede, s.sede_id,
         s.nombre AS nombre_sede, s.direccion AS direccion_sede, ci.nombre AS ciudad_sede,
         d.nombre AS departamento_sede, current_date AS saved
  FROM sede s JOIN ciudad ci ON ci.ciudad_id = s.ciudad_id
  JOIN departamento d ON d.departamento_id = ci.departamento_id
),
dim_novedad AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS key_dim_novedad, id AS novedad_id,
         tipo_novedad_id, descripcion, current_date AS saved
  FROM novedad_servicio
),
dim_estado AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS key_dim_estado, id AS estado_id,
         nombre AS nombre_estado, descripcion, current_date AS saved
  FROM estado
)"""

_MILESTONE_TS = [("iniciado", "min", 1), ("asignado", "min", 2), ("novedad", "min", 3),
                 ("ultima_novedad", "max", 3), ("recogido", "min", 4), ("entregado", "min", 5),
                 ("cerrado", "min", 6)]

SNAPSHOT_CTES = f"""
log_events AS (
  SELECT DISTINCT id, servicio_id, estado_id,
         CASE WHEN fecha IS NOT NULL AND coalesce(regexp_matches(hora, {TIME_OK}), false)
              THEN fecha + CAST(substr(hora, 1, 8) AS TIME) END AS ts
  FROM estado_servicio
),
folded AS (
  SELECT servicio_id,
         {", ".join(f"{fn}(ts) FILTER (WHERE estado_id = {code}) AS t_{m}" for m, fn, code in _MILESTONE_TS)},
         count(*) FILTER (WHERE estado_id = 3) AS cantidad_novedades
  FROM log_events WHERE estado_id BETWEEN 1 AND 6 GROUP BY servicio_id
),
svc AS (
  SELECT f.*, s.cliente_id, s.mensajero_id,
         abs(date_diff('second', t_iniciado, t_asignado)) AS d_asignacion,
         abs(date_diff('second', t_novedad, t_ultima_novedad)) AS d_total_novedades,
         abs(date_diff('second', coalesce(t_ultima_novedad, t_asignado), t_recogido)) AS d_recogida,
         abs(date_diff('second', t_recogido, t_entregado)) AS d_entrega,
         abs(date_diff('second', t_entregado, t_cerrado)) AS d_cierre
  FROM folded f JOIN servicio s ON s.id = f.servicio_id
),
snapshot AS (
  SELECT CAST(row_number() OVER (ORDER BY v.servicio_id) AS BIGINT) AS key_hecho_entrega_acumulado,
         v.servicio_id, df.key_dim_fecha, dc.key_dim_cliente, dm.key_dim_mensajero, dh.key_dim_hora,
         {", ".join(f"CAST(t_{m} AS DATE) AS fecha_{m}, strftime(t_{m}, '%H:%M:%S') AS hora_{m}" for m, _, _ in _MILESTONE_TS)},
         {", ".join(f"{hms('d_' + p)} AS tiempo_{p}" for p in ["asignacion", "total_novedades", "recogida", "entrega", "cierre"])},
         CAST(cantidad_novedades AS BIGINT) AS cantidad_novedades, current_date AS saved
  FROM svc v
  LEFT JOIN dim_fecha df ON df.fecha = CAST(v.t_iniciado AS DATE)
  LEFT JOIN dim_cliente dc ON dc.cliente_id = v.cliente_id
  LEFT JOIN dim_mensajero dm ON dm.mensajero_id = v.mensajero_id
  LEFT JOIN dim_hora dh ON dh.hora = hour(v.t_iniciado)
)"""


def _service_fact(kind: str, own: bool) -> str:
    hourly = kind == "hora"
    name = "fact_hourly" if hourly else "fact_daily"
    branch = ("JOIN servicio sv ON sv.id = s.servicio_id JOIN dim_sede b ON b.sede_id = sv.sede_id"
              if own else "JOIN dim_sede b ON b.sede_id = c.cliente_id")
    keys = (["key_dim_fecha", "key_dim_cliente", "key_dim_sede", "key_dim_mensajero", "key_dim_hora"]
            if hourly else ["key_dim_fecha", "key_dim_cliente", "key_dim_sede", "key_dim_mensajero"])
    cond = ("s.hora_iniciado IS NOT NULL AND s.key_dim_fecha IS NOT NULL AND s.key_dim_hora IS NOT NULL"
            if hourly else
            "s.fecha_iniciado IS NOT NULL AND s.key_dim_fecha IN (SELECT key_dim_fecha FROM dim_fecha)")
    measure = "cantidad_servicios" if hourly else "cantidad_servicios_dia"
    key = "key_hecho_entrega_servicio_hora" if hourly else "key_hecho_entrega_servicio_diaria"
    sel = ", ".join(f"{'b' if k == 'key_dim_sede' else 's'}.{k}" for k in keys)
    return f"""
{name}_rows AS (
  SELECT {sel}, s.servicio_id
  FROM snapshot s JOIN dim_cliente c ON c.key_dim_cliente = s.key_dim_cliente {branch}
  WHERE {cond} AND s.key_dim_mensajero IS NOT NULL
),
{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY servicio_id, {", ".join(keys)}) AS BIGINT) AS {key},
         {", ".join(keys)}, servicio_id, CAST(count(*) AS BIGINT) AS {measure}, current_date AS saved
  FROM {name}_rows GROUP BY {", ".join(keys)}, servicio_id
)"""


def _incident_fact(own: bool) -> str:
    join = "s.id = n.servicio_id" if own else "s.cliente_id = n.id"
    order = "n.id" if own else "n.id, s.id"
    return f"""
fact_incident AS (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS key_hecho_novedades_servicio,
         df.key_dim_fecha, dc.key_dim_cliente, dn.key_dim_novedad,
         CAST(n.fecha_novedad AS DATE) AS fecha_hora_novedad, n.descripcion, current_date AS saved
  FROM novedad_servicio n JOIN servicio s ON {join}
  LEFT JOIN dim_fecha df ON df.fecha = CAST(n.fecha_novedad AS DATE)
  LEFT JOIN dim_cliente dc ON dc.cliente_id = s.cliente_id
  LEFT JOIN dim_novedad dn ON dn.novedad_id = n.id
)"""


def with_ctes(*parts: str, body: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n" + body


BASE = (DIMENSION_CTES, SNAPSHOT_CTES)

DIM_CUSTOMER_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_cliente ORDER BY key_dim_cliente")
DIM_COURIER_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_mensajero ORDER BY key_dim_mensajero")
DIM_BRANCH_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_sede ORDER BY key_dim_sede")
DIM_INCIDENT_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_novedad ORDER BY key_dim_novedad")
DIM_STATUS_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_estado ORDER BY key_dim_estado")
DIM_DATE_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_fecha ORDER BY key_dim_fecha")
DIM_HOUR_SQL = with_ctes(DIMENSION_CTES, body="SELECT * FROM dim_hora ORDER BY key_dim_hora")

FACT_SNAPSHOT_SQL = with_ctes(*BASE, body="SELECT * FROM snapshot ORDER BY key_hecho_entrega_acumulado")
FACT_HOURLY_SQL = with_ctes(*BASE, _service_fact("hora", False), body="SELECT * FROM fact_hourly")
FACT_DAILY_SQL = with_ctes(*BASE, _service_fact("dia", False), body="SELECT * FROM fact_daily")
FACT_HOURLY_OWN_BRANCH_SQL = with_ctes(*BASE, _service_fact("hora", True), body="SELECT * FROM fact_hourly")
FACT_DAILY_OWN_BRANCH_SQL = with_ctes(*BASE, _service_fact("dia", True), body="SELECT * FROM fact_daily")
FACT_INCIDENT_SQL = with_ctes(DIMENSION_CTES, _incident_fact(False), body="SELECT * FROM fact_incident")
FACT_INCIDENT_OWN_SERVICE_SQL = with_ctes(DIMENSION_CTES, _incident_fact(True),
                                          body="SELECT * FROM fact_incident")

_DAILY = (*BASE, _service_fact("dia", False))
_HOURLY = (*BASE, _service_fact("hora", False))

MONTHLY_DEMAND_SQL = with_ctes(*_DAILY, body=f"""
SELECT d.anio, {MONTHS}[d.mes] AS mes, CAST(count(*) AS BIGINT) AS total_servicios,
       {share("count(*)", "sum(count(*)) OVER (PARTITION BY d.anio)")} AS porcentaje_anual
FROM fact_daily f JOIN dim_fecha d ON d.key_dim_fecha = f.key_dim_fecha
GROUP BY d.anio, d.mes ORDER BY d.anio, d.mes""")

WEEKDAY_DEMAND_SQL = with_ctes(*_DAILY, body=f"""
SELECT {WEEKDAYS}[d.dia_semana + 1] AS dia, CAST(count(*) AS BIGINT) AS total_servicios,
       {share("count(*)", "sum(count(*)) OVER ()")} AS porcentaje_total,
       {round2("sum(f.cantidad_servicios_dia)", "count(*)")} AS promedio_servicios_por_dia
FROM fact_daily f JOIN dim_fecha d ON d.key_dim_fecha = f.key_dim_fecha
GROUP BY d.dia_semana ORDER BY d.dia_semana""")

HOURLY_LOAD_SQL = with_ctes(*_HOURLY, body=f"""
SELECT h.hora, h.periodo_dia, CAST(count(*) AS BIGINT) AS total_servicios,
       {share("count(*)", "sum(count(*)) OVER ()")} AS porcentaje_servicios
FROM fact_hourly f JOIN dim_hora h ON h.key_dim_hora = f.key_dim_hora
GROUP BY h.hora, h.periodo_dia ORDER BY total_servicios DESC, h.hora""")

CUSTOMER_MONTHLY_SQL = with_ctes(*_HOURLY, body=f"""
SELECT c.cliente_id, c.nombre AS nombre_cliente, d.anio, {MONTHS}[d.mes] AS mes,
       CAST(count(*) AS BIGINT) AS total_servicios
FROM fact_hourly f JOIN dim_fecha d ON d.key_dim_fecha = f.key_dim_fecha
JOIN dim_cliente c ON c.key_dim_cliente = f.key_dim_cliente
GROUP BY c.cliente_id, c.nombre, d.anio, d.mes ORDER BY c.cliente_id, d.anio, d.mes""")


def _avg_minutes(col: str) -> str:
    return f"avg({text_secs(col)}) / 60.0"


COURIER_SCORECARD_SQL = with_ctes(*BASE, body=f"""
SELECT m.mensajero_id, CAST(count(*) AS BIGINT) AS total_servicios,
       {_avg_minutes("s.tiempo_asignacion")} AS promedio_minutos_asignacion,
       {_avg_minutes("s.tiempo_recogida")} AS promedio_minutos_recogida,
       {_avg_minutes("s.tiempo_entrega")} AS promedio_minutos_entrega,
       {_avg_minutes("s.tiempo_cierre")} AS promedio_minutos_cierre,
       CAST(count(*) FILTER (WHERE s.cantidad_novedades > 0) AS BIGINT) AS servicios_con_novedades,
       CAST(count(s.fecha_cerrado) AS BIGINT) AS servicios_completados,
       {round2("100 * count(s.fecha_cerrado)", "count(*)")} AS porcentaje_completados
FROM snapshot s JOIN dim_mensajero m ON m.key_dim_mensajero = s.key_dim_mensajero
GROUP BY m.mensajero_id ORDER BY total_servicios DESC, m.mensajero_id""")


def _top_branch_sql(own: bool) -> str:
    counted = """
counted AS (
  SELECT c.cliente_id, c.nombre, b.sede_id, b.nombre_sede, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY c.cliente_id) AS total,
         rank() OVER (PARTITION BY c.cliente_id ORDER BY count(*) DESC) AS rk
  FROM fact_hourly f JOIN dim_cliente c ON c.key_dim_cliente = f.key_dim_cliente
  JOIN dim_sede b ON b.key_dim_sede = f.key_dim_sede
  GROUP BY c.cliente_id, c.nombre, b.sede_id, b.nombre_sede
)"""
    return with_ctes(*BASE, _service_fact("hora", own), counted, body=f"""
SELECT cliente_id, nombre AS nombre_cliente, sede_id, nombre_sede,
       CAST(n AS BIGINT) AS servicios_en_sede, CAST(total AS BIGINT) AS total_servicios_cliente,
       {share("n", "total")} AS porcentaje_del_total
FROM counted WHERE rk = 1 ORDER BY servicios_en_sede DESC, cliente_id, sede_id""")


TOP_BRANCH_PER_CUSTOMER_SQL = _top_branch_sql(False)
TOP_BRANCH_OWN_BRANCH_SQL = _top_branch_sql(True)

_GAP = (f"date_diff('second', {ts_of('fecha_iniciado', 'hora_iniciado')}, "
        f"{ts_of('fecha_cerrado', 'hora_cerrado')})")

CYCLE_TIME_SQL = with_ctes(*BASE, body=f"""
SELECT CAST(count(*) AS BIGINT) AS total_servicios_completados,
       {round2("sum(g)", "count(g) * 60")} AS promedio_minutos,
       {round2("sum(g)", "count(g) * 3600")} AS promedio_horas,
       {round2("sum(g)", "count(g) * 86400")} AS promedio_dias,
       {round2("min(g)", "3600")} AS min_horas,
       {round2("max(g)", "3600")} AS max_horas
FROM (SELECT {_GAP} AS g FROM snapshot WHERE fecha_cerrado IS NOT NULL) t""")


def _phase_row(col: str, label: str) -> str:
    d = "DECIMAL(10,2)"
    return f"""SELECT '{label}' AS fase, CAST(count(v) AS BIGINT) AS servicios_con_tiempo,
       {round2("sum(v)", "count(v) * 60", d)} AS promedio_minutos,
       {round2("sum(v)", "count(v) * 3600", d)} AS promedio_horas,
       {round2("min(v)", "60", d)} AS min_minutos, {round2("max(v)", "60", d)} AS max_minutos,
       {round2("CAST(quantile_cont(v, 0.5) * 2 AS BIGINT)", "120", d)} AS mediana_minutos
FROM (SELECT {text_secs(col)} AS v FROM snapshot) t"""


PHASE_BOTTLENECK_SQL = with_ctes(*BASE, body="SELECT * FROM (\n" + "\nUNION ALL\n".join(
    _phase_row(f"tiempo_{p}", label) for p, label in
    [("asignacion", "Asignación"), ("recogida", "Recogida"), ("entrega", "Entrega"), ("cierre", "Cierre")])
    + "\n) ORDER BY promedio_minutos DESC NULLS FIRST, fase")


def _incident_frequency_sql(own: bool) -> str:
    return with_ctes(DIMENSION_CTES, _incident_fact(own), body="""
SELECT n.descripcion AS novedad, CAST(count(*) AS BIGINT) AS cantidad_presentaciones
FROM fact_incident f JOIN dim_novedad n ON n.key_dim_novedad = f.key_dim_novedad
GROUP BY n.descripcion ORDER BY cantidad_presentaciones DESC, novedad NULLS FIRST""")


INCIDENT_FREQUENCY_SQL = _incident_frequency_sql(False)
INCIDENT_FREQUENCY_OWN_SERVICE_SQL = _incident_frequency_sql(True)

CUSTOMER_BRANCH_VOLUME_SQL = with_ctes(*_DAILY, body="""
SELECT c.nombre AS nombre_cliente, b.nombre_sede, CAST(count(*) AS BIGINT) AS total_servicios
FROM fact_daily f JOIN dim_cliente c ON c.key_dim_cliente = f.key_dim_cliente
JOIN dim_sede b ON b.key_dim_sede = f.key_dim_sede
GROUP BY c.nombre, b.nombre_sede ORDER BY total_servicios DESC, nombre_cliente NULLS FIRST,
  b.nombre_sede NULLS FIRST""")

_TOTAL = " + ".join(f"coalesce({text_secs('tiempo_' + p)}, 0)" for p in ["asignacion", "recogida", "entrega", "cierre"])

_IQR_CTES = f"""
totals AS (
  SELECT CASE WHEN cantidad_novedades > 0 THEN 'Con Novedades' ELSE 'Sin Novedades' END AS grupo,
         {_TOTAL} AS total
  FROM snapshot WHERE tiempo_asignacion <> '00:00:00'
),
fences AS (
  SELECT grupo, quantile_cont(total, 0.75) + (quantile_cont(total, 0.75) - quantile_cont(total, 0.25)) * 1.5 AS fence
  FROM totals GROUP BY grupo
)"""

INCIDENT_IMPACT_IQR_SQL = with_ctes(*BASE, _IQR_CTES, body=f"""
SELECT t.grupo AS tipo_servicio, CAST(count(*) AS BIGINT) AS total_servicios,
       {round2("sum(t.total)", "count(*) * 3600")} AS promedio_horas,
       {round2("min(t.total)", "3600")} AS min_horas, {round2("max(t.total)", "3600")} AS max_horas,
       {round2("CAST(quantile_cont(t.total, 0.5) * 2 AS BIGINT)", "7200")} AS mediana
FROM totals t JOIN fences f ON f.grupo = t.grupo WHERE t.total <= f.fence
GROUP BY t.grupo ORDER BY t.grupo""")

WEEKDAY_RECONCILIATION_SQL = with_ctes(*_DAILY, body="""
SELECT d.dia_semana, CAST(count(*) AS BIGINT) AS total_servicios
FROM fact_daily f JOIN dim_fecha d ON d.key_dim_fecha = f.key_dim_fecha
GROUP BY d.dia_semana ORDER BY d.dia_semana""")


# Data-quality checks ----------------------------------------------------------------

def _null_profile() -> str:
    from estrella.sources.schemas import SOURCE_SCHEMAS
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS tabla, '{f.name}' AS columna, '{f.dataType.simpleString()}' AS tipo, "
                         f"CAST(count(*) AS BIGINT) AS filas, CAST(count(*) - count({f.name}) AS BIGINT) AS nulos "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile()

DISTINCT_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS filas, CAST(count(DISTINCT servicio_id) AS BIGINT) AS servicios,
       CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM estado_servicio"""

VALUE_DISTRIBUTION_SQL = """
SELECT estado_id, CAST(count(*) AS BIGINT) AS n FROM estado_servicio WHERE estado_id IS NOT NULL
GROUP BY estado_id ORDER BY n DESC, estado_id"""

REPEATED_STATES_SQL = """
SELECT estado_id, CAST(count(*) AS BIGINT) AS servicios FROM (
  SELECT e.servicio_id, e.estado_id FROM (SELECT DISTINCT * FROM estado_servicio) e
  WHERE e.servicio_id IN (SELECT id FROM servicio)
  GROUP BY e.servicio_id, e.estado_id HAVING count(*) > 1
) t GROUP BY estado_id ORDER BY estado_id"""

BUSIEST_ENTITY_TRACE_SQL = """
WITH top AS (
  SELECT servicio_id FROM estado_servicio GROUP BY servicio_id ORDER BY count(*) DESC, servicio_id LIMIT 1
)
SELECT e.* FROM estado_servicio e WHERE e.servicio_id = (SELECT servicio_id FROM top)
ORDER BY e.fecha NULLS LAST, e.hora NULLS LAST, e.id"""

_PRESENCE = ["iniciado", "asignado", "novedad", "recogido", "entregado", "cerrado"]

MILESTONE_COMPLETENESS_SQL = with_ctes(*BASE, body="\nUNION ALL\n".join(
    f"""SELECT '{m}' AS hito, CAST(count(*) FILTER (WHERE fecha_{m} IS NOT NULL AND hora_{m} IS NOT NULL) AS BIGINT) AS presentes,
       {round2(f"100 * count(*) FILTER (WHERE fecha_{m} IS NOT NULL AND hora_{m} IS NOT NULL)", "count(*)")} AS porcentaje,
       CAST(count(*) FILTER (WHERE fecha_{m} IS NULL) AS BIGINT) AS sin_fecha,
       CAST(count(*) FILTER (WHERE hora_{m} IS NULL) AS BIGINT) AS sin_hora
FROM snapshot""" for m in _PRESENCE))

_ORDERED = ["iniciado", "asignado", "recogido", "entregado", "cerrado"]

SEQUENCE_VIOLATIONS_SQL = with_ctes(*BASE, f"""
steps AS (
  {" UNION ALL ".join(f"SELECT servicio_id, {i} AS pos, '{m}' AS paso, {ts_of(f'fecha_{m}', f'hora_{m}')} AS ts FROM snapshot WHERE fecha_{m} IS NOT NULL AND hora_{m} IS NOT NULL" for i, m in enumerate(_ORDERED))}
),
paired AS (
  SELECT servicio_id, paso, ts, lead(paso) OVER w AS siguiente, lead(ts) OVER w AS ts_siguiente
  FROM steps WINDOW w AS (PARTITION BY servicio_id ORDER BY pos)
)""", body="""
SELECT servicio_id, paso, siguiente, ts, ts_siguiente FROM paired WHERE ts_siguiente < ts""")

_DURATIONS = ["tiempo_asignacion", "tiempo_total_novedades", "tiempo_recogida", "tiempo_entrega", "tiempo_cierre"]

TOP_DURATIONS_SQL = with_ctes(*BASE, f"""
vals AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS columna, {c} AS valor FROM snapshot" for c in _DURATIONS)}
),
counted AS (
  SELECT columna, valor, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY columna ORDER BY count(*) DESC, valor) AS rn
  FROM vals GROUP BY columna, valor
)""", body="SELECT columna, valor, n FROM counted WHERE rn <= 5 ORDER BY columna, n DESC, valor")

LOOKUP_AUDIT_SQL = with_ctes(*BASE, body="""
SELECT 'antes' AS paso, CAST(count(*) AS BIGINT) AS filas FROM svc
UNION ALL SELECT 'fecha', count(*) FROM svc v LEFT JOIN dim_fecha d ON d.fecha = CAST(v.t_iniciado AS DATE)
UNION ALL SELECT 'cliente', count(*) FROM svc v LEFT JOIN dim_fecha d ON d.fecha = CAST(v.t_iniciado AS DATE)
  LEFT JOIN dim_cliente c ON c.cliente_id = v.cliente_id
UNION ALL SELECT 'mensajero', count(*) FROM svc v LEFT JOIN dim_fecha d ON d.fecha = CAST(v.t_iniciado AS DATE)
  LEFT JOIN dim_cliente c ON c.cliente_id = v.cliente_id LEFT JOIN dim_mensajero m ON m.mensajero_id = v.mensajero_id
UNION ALL SELECT 'hora', count(*) FROM snapshot""")

_TIMED = f"""
timed AS (
  SELECT DISTINCT id, servicio_id, estado_id, fecha + CAST(substr(hora, 1, 8) AS TIME) AS ts, registrado
  FROM estado_servicio
  WHERE fecha IS NOT NULL AND coalesce(regexp_matches(hora, {TIME_OK}), false)
)"""

RANGE_AND_SAMPLE_SQL = with_ctes(_TIMED, """
ranked AS (
  SELECT estado_id, id, servicio_id, ts, min(ts) OVER (PARTITION BY estado_id) AS min_ts,
         max(ts) OVER (PARTITION BY estado_id) AS max_ts,
         row_number() OVER (PARTITION BY estado_id ORDER BY ts, id) AS rn
  FROM timed
)""", body="SELECT estado_id, id, servicio_id, ts, min_ts, max_ts FROM ranked WHERE rn <= 3 ORDER BY estado_id, ts, id")


def _orphans(table, column, ref, key) -> str:
    return (f"SELECT '{table}' AS tabla, '{column}' AS columna, '{ref}' AS referencia, "
            f"CAST(count(*) FILTER (WHERE t.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ref} r WHERE r.{key} = t.{column})) AS BIGINT) AS huerfanos, "
            f"CAST(count(*) FILTER (WHERE t.{column} IS NULL) AS BIGINT) AS nulos FROM {table} t")


def _source_reference_check() -> str:
    from estrella.plans.checks import SOURCE_REFERENCES
    return "\nUNION ALL\n".join(_orphans(*r) for r in SOURCE_REFERENCES)


SOURCE_REFERENCE_CHECK_SQL = _source_reference_check()

DUPLICATE_STATUS_ROWS_SQL = """
SELECT id, any_value(servicio_id) AS servicio_id, any_value(estado_id) AS estado_id,
       CAST(count(*) AS BIGINT) AS copias
FROM estado_servicio GROUP BY id HAVING count(*) > 1"""

LATE_STATUS_ROWS_SQL = with_ctes(_TIMED, body="""
SELECT id, servicio_id, estado_id, ts, registrado,
       date_diff('microsecond', ts, registrado) / 3600000000.0 AS retraso_horas
FROM timed WHERE date_diff('microsecond', ts, registrado) > 24 * 3600000000""")

STATUS_LOG_CLEAN_SQL = f"""
SELECT e.id, e.servicio_id, e.estado_id,
       CASE WHEN e.fecha IS NOT NULL AND coalesce(regexp_matches(e.hora, {TIME_OK}), false)
            THEN e.fecha + CAST(substr(e.hora, 1, 8) AS TIME) END AS ts,
       e.registrado,
       CASE WHEN e.fecha IS NULL THEN 'fecha_nula'
            WHEN NOT coalesce(regexp_matches(e.hora, {TIME_OK}), false) THEN 'hora_invalida'
            WHEN e.estado_id NOT IN (SELECT id FROM estado) THEN 'estado_desconocido'
            WHEN e.servicio_id NOT IN (SELECT id FROM servicio) THEN 'servicio_desconocido' END AS motivo
FROM (SELECT DISTINCT * FROM estado_servicio) e"""

CUSTOMER_TAX_ID_DUPLICATES_SQL = """
SELECT nit, CAST(count(*) AS BIGINT) AS clientes, list_sort(list(cliente_id)) AS cliente_ids
FROM (SELECT regexp_replace(nit_cliente, '[^0-9]', '', 'g') AS nit, cliente_id FROM cliente) t
WHERE nit IS NOT NULL AND nit <> '' GROUP BY nit HAVING count(*) >= 2 ORDER BY nit"""


# Further analyses ---------------------------------------------------------------------

COURIER_ACTIVE_MONTHLY_SQL = """
WITH months AS (
  SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes, CAST(m AS DATE) AS first_day,
         CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS last_day
  FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m)
)
SELECT anio, mes, CAST(count(c.id) AS BIGINT) AS mensajeros
FROM months LEFT JOIN mensajero c
  ON c.fecha_entrada IS NOT NULL AND c.fecha_entrada <= months.last_day
 AND (c.fecha_salida IS NULL OR (c.fecha_salida >= months.first_day AND c.fecha_salida >= c.fecha_entrada))
GROUP BY anio, mes ORDER BY anio, mes"""

CITY_MONTHLY_DEMAND_SQL = with_ctes(*BASE, body="""
SELECT ci.ciudad_id, ci.nombre AS ciudad, d.nombre AS departamento,
       CAST(year(v.t_iniciado) AS INTEGER) AS anio, CAST(month(v.t_iniciado) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS servicios
FROM svc v LEFT JOIN cliente c ON c.cliente_id = v.cliente_id
LEFT JOIN ciudad ci ON ci.ciudad_id = c.ciudad_id
LEFT JOIN departamento d ON d.departamento_id = ci.departamento_id
WHERE v.t_iniciado IS NOT NULL
GROUP BY ALL ORDER BY ci.ciudad_id NULLS FIRST, anio, mes""")

CUSTOMER_TYPE_CYCLE_TIME_SQL = with_ctes(*BASE, body=f"""
SELECT c.tipo_cliente, CAST(count(*) AS BIGINT) AS servicios_cerrados,
       avg({_GAP}) / 3600.0 AS promedio_horas, quantile_cont({_GAP}, 0.5) / 3600.0 AS mediana_horas
FROM snapshot s LEFT JOIN dim_cliente c ON c.key_dim_cliente = s.key_dim_cliente
WHERE s.fecha_iniciado IS NOT NULL AND s.fecha_cerrado IS NOT NULL
GROUP BY c.tipo_cliente ORDER BY c.tipo_cliente NULLS FIRST""")

_PHASE_LONG = f"""
phase_long AS (
  {" UNION ALL ".join(f"SELECT fecha_iniciado, hora_iniciado, '{p}' AS fase, {text_secs('tiempo_' + p)} AS v FROM snapshot" for p in ["asignacion", "recogida", "entrega", "cierre"])}
)"""

PHASE_PERCENTILES_MONTHLY_SQL = with_ctes(*BASE, _PHASE_LONG, body="""
SELECT CAST(year(fecha_iniciado) AS INTEGER) AS anio, CAST(month(fecha_iniciado) AS INTEGER) AS mes, fase,
       CAST(count(*) AS BIGINT) AS servicios, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90,
       quantile_cont(v, 0.99) AS p99
FROM phase_long WHERE fecha_iniciado IS NOT NULL AND v IS NOT NULL
GROUP BY ALL ORDER BY anio, mes, fase""")

ASSIGNMENT_TIME_BY_HOUR_SQL = with_ctes(*BASE, body=f"""
SELECT CAST(substr(hora_iniciado, 1, 2) AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS servicios,
       avg(v) / 60.0 AS promedio_minutos, quantile_cont(v, 0.5) / 60.0 AS mediana_minutos
FROM (SELECT hora_iniciado, {text_secs('tiempo_asignacion')} AS v FROM snapshot) t
WHERE hora_iniciado IS NOT NULL AND v IS NOT NULL GROUP BY ALL ORDER BY hora""")

MONTHLY_GROWTH_SQL = with_ctes(*BASE, """
per_month AS (
  SELECT date_trunc('month', t_iniciado) AS m, count(*) AS n FROM svc WHERE t_iniciado IS NOT NULL GROUP BY 1
),
months AS (
  SELECT m FROM range((SELECT min(m) FROM per_month), (SELECT max(m) FROM per_month) + INTERVAL 1 DAY,
                      INTERVAL 1 MONTH) r(m)
),
filled AS (
  SELECT months.m, CAST(coalesce(p.n, 0) AS BIGINT) AS servicios FROM months LEFT JOIN per_month p ON p.m = months.m
)""", body="""
SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes, servicios,
       lag(servicios) OVER (ORDER BY m) AS anterior,
       CASE WHEN lag(servicios) OVER (ORDER BY m) <> 0
            THEN (servicios - lag(servicios) OVER (ORDER BY m)) * 100.0 / lag(servicios) OVER (ORDER BY m) END
         AS variacion_pct
FROM filled ORDER BY m""")

CITY_COURIER_PERFORMANCE_SQL = with_ctes(*BASE, body=f"""
SELECT m.ciudad_operacion, CAST(count(*) AS BIGINT) AS servicios,
       CAST(count(DISTINCT m.mensajero_id) AS BIGINT) AS mensajeros,
       {_avg_minutes("s.tiempo_entrega")} AS promedio_minutos_entrega,
       {round2("100 * count(s.fecha_cerrado)", "count(*)")} AS porcentaje_cerrados
FROM snapshot s JOIN dim_mensajero m ON m.key_dim_mensajero = s.key_dim_mensajero
GROUP BY m.ciudad_operacion ORDER BY servicios DESC, m.ciudad_operacion""")

EVENTS_MILESTONE_PIVOT_SQL = """
SELECT user_id,
       min(ts) FILTER (WHERE event_type = 'view') AS primer_view,
       min(ts) FILTER (WHERE event_type = 'click') AS primer_click,
       min(ts) FILTER (WHERE event_type = 'signup') AS primer_signup,
       min(ts) FILTER (WHERE event_type = 'purchase') AS primer_purchase,
       min(ts) FILTER (WHERE event_type = 'error') AS primer_error,
       max(ts) AS ultimo_evento, CAST(count(*) AS BIGINT) AS eventos,
       CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS errores,
       abs(date_diff('second', date_trunc('second', min(ts) FILTER (WHERE event_type = 'signup')),
                               date_trunc('second', min(ts) FILTER (WHERE event_type = 'purchase'))))
         AS segundos_signup_compra
FROM events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY user_id"""

INCIDENT_FREQUENCY_NORMALIZED_SQL = """
SELECT novedad, CAST(count(*) AS BIGINT) AS cantidad, CAST(count(DISTINCT servicio_id) AS BIGINT) AS servicios
FROM (SELECT trim(regexp_replace(lower(nfc_normalize(descripcion)), '\\s+', ' ', 'g')) AS novedad, servicio_id
      FROM novedad_servicio WHERE descripcion IS NOT NULL) t
WHERE novedad <> '' GROUP BY novedad ORDER BY cantidad DESC, novedad"""

COURIER_DAILY_WORKLOAD_SQL = with_ctes(*BASE, """
ev AS (
  SELECT mensajero_id, CAST(t_iniciado AS DATE) AS fecha, 1 AS k FROM svc WHERE t_iniciado IS NOT NULL
  UNION ALL SELECT mensajero_id, CAST(t_entregado AS DATE), 2 FROM svc WHERE t_entregado IS NOT NULL
  UNION ALL SELECT mensajero_id, CAST(fecha_novedad AS DATE), 3 FROM novedad_servicio
)""", body="""
SELECT mensajero_id, fecha, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS iniciados,
       CAST(count(*) FILTER (WHERE k = 2) AS BIGINT) AS entregados,
       CAST(count(*) FILTER (WHERE k = 3) AS BIGINT) AS novedades
FROM ev WHERE mensajero_id IS NOT NULL GROUP BY mensajero_id, fecha ORDER BY mensajero_id, fecha""")

OPEN_BACKLOG_DAILY_SQL = with_ctes(*BASE, """
days AS (SELECT CAST(d AS DATE) AS fecha FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d))""",
                                   body="""
SELECT days.fecha, CAST(count(v.servicio_id) AS BIGINT) AS abiertos
FROM days LEFT JOIN svc v ON v.t_iniciado IS NOT NULL AND CAST(v.t_iniciado AS DATE) <= days.fecha
  AND (v.t_cerrado IS NULL OR CAST(v.t_cerrado AS DATE) > days.fecha)
GROUP BY days.fecha ORDER BY days.fecha""")

STATUS_DWELL_TIME_SQL = with_ctes(_TIMED, """
seq AS (
  SELECT estado_id, date_diff('second', ts, lead(ts) OVER (PARTITION BY servicio_id ORDER BY ts, id)) AS g
  FROM timed WHERE estado_id BETWEEN 1 AND 6 AND servicio_id IN (SELECT id FROM servicio)
)""", body="""
SELECT estado_id, CAST(count(*) AS BIGINT) AS transiciones, avg(g) AS promedio_segundos,
       quantile_cont(g, 0.5) AS mediana_segundos
FROM seq WHERE g IS NOT NULL GROUP BY estado_id ORDER BY estado_id""")

COURIER_INCIDENT_RATE_SQL = """
SELECT m.id AS mensajero_id,
       CAST((SELECT count(*) FROM servicio s WHERE s.mensajero_id = m.id) AS BIGINT) AS servicios,
       CAST((SELECT count(*) FROM novedad_servicio n WHERE n.mensajero_id = m.id) AS BIGINT) AS novedades,
       CASE WHEN (SELECT count(*) FROM servicio s WHERE s.mensajero_id = m.id) > 0
            THEN (SELECT count(*) FROM novedad_servicio n WHERE n.mensajero_id = m.id) * 1.0
                 / (SELECT count(*) FROM servicio s WHERE s.mensajero_id = m.id) END AS tasa
FROM mensajero m ORDER BY m.id"""

CUSTOMER_CHURN_MONTHLY_SQL = with_ctes(*BASE, """
pm AS (
  SELECT cliente_id, year(t_iniciado) * 12 + month(t_iniciado) - 1 AS m, count(*) AS n
  FROM svc WHERE cliente_id IS NOT NULL AND t_iniciado IS NOT NULL GROUP BY 1, 2
),
nx AS (
  SELECT *, lead(m) OVER (PARTITION BY cliente_id ORDER BY m) AS nm, (SELECT max(m) FROM pm) AS last FROM pm
)""", body="""
SELECT cliente_id, CAST((m + 1) // 12 AS INTEGER) AS anio, CAST((m + 1) % 12 + 1 AS INTEGER) AS mes,
       CAST(n AS BIGINT) AS servicios_mes_anterior,
       CAST(coalesce(nm, last + 1) - (m + 1) AS INTEGER) AS meses_sin_servicios, nm IS NOT NULL AS regresa
FROM nx WHERE m < last AND (nm IS NULL OR nm > m + 1) ORDER BY anio, mes, cliente_id""")

COURIER_TENURE_PERFORMANCE_SQL = with_ctes(*BASE, """
entry AS (SELECT id, min(fecha_entrada) AS entrada FROM mensajero WHERE fecha_entrada IS NOT NULL GROUP BY id),
r AS (
  SELECT v.mensajero_id, CAST(v.t_iniciado AS DATE) AS fecha, e.entrada,
         NULLIF(v.d_asignacion, 0) AS a, NULLIF(v.d_entrega, 0) AS d
  FROM svc v JOIN entry e ON e.id = v.mensajero_id
  WHERE v.t_iniciado IS NOT NULL AND CAST(v.t_iniciado AS DATE) >= e.entrada
)""", body="""
SELECT CAST(year(fecha) * 12 + month(fecha) - year(entrada) * 12 - month(entrada) AS INTEGER) AS meses_antiguedad,
       CAST(count(DISTINCT mensajero_id) AS BIGINT) AS mensajeros, CAST(count(*) AS BIGINT) AS servicios,
       CASE WHEN count(a) > 0 THEN sum(a) / (count(a) * 60.0) END AS promedio_minutos_asignacion,
       CASE WHEN count(d) > 0 THEN sum(d) / (count(d) * 60.0) END AS promedio_minutos_entrega
FROM r GROUP BY 1 ORDER BY 1""")

BRANCH_SLA_BREACHES_DAILY_SQL = with_ctes(*BASE, """
names AS (SELECT sede_id, min(nombre) AS nombre_sede FROM sede GROUP BY sede_id),
r AS (
  SELECT s.sede_id, CAST(v.t_entregado AS DATE) AS fecha, v.d_entrega AS d
  FROM svc v JOIN servicio s ON s.id = v.servicio_id
  WHERE s.sede_id IS NOT NULL AND v.d_entrega IS NOT NULL AND v.d_entrega <> 0
)""", body=f"""
SELECT r.sede_id, n.nombre_sede, r.fecha, CAST(count(*) AS BIGINT) AS entregas,
       CAST(count(*) FILTER (WHERE d > 3600) AS BIGINT) AS incumplidas,
       {round2("100 * count(*) FILTER (WHERE d > 3600)", "count(*)")} AS porcentaje_incumplidas,
       CAST(max(d) AS DOUBLE) / 60.0 AS maximo_minutos
FROM r LEFT JOIN names n ON n.sede_id = r.sede_id
GROUP BY r.sede_id, n.nombre_sede, r.fecha ORDER BY r.fecha, r.sede_id""")

BRANCH_WEEKDAY_HOUR_LOAD_SQL = with_ctes(*BASE, body="""
SELECT s.sede_id, CAST(isodow(v.t_iniciado) - 1 AS INTEGER) AS dia_semana, CAST(hour(v.t_iniciado) AS INTEGER) AS hora,
       CAST(count(*) AS BIGINT) AS servicios
FROM svc v JOIN servicio s ON s.id = v.servicio_id
WHERE v.t_iniciado IS NOT NULL AND s.sede_id IS NOT NULL
GROUP BY ALL ORDER BY s.sede_id, dia_semana, hora""")

INCIDENT_TYPE_MONTHLY_SQL = """
SELECT tipo_novedad_id, CAST(year(fecha_novedad) AS INTEGER) AS anio, CAST(month(fecha_novedad) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS incidentes, CAST(count(DISTINCT servicio_id) AS BIGINT) AS servicios
FROM novedad_servicio GROUP BY ALL ORDER BY tipo_novedad_id NULLS FIRST, anio, mes"""

SERVICE_FUNNEL_MONTHLY_SQL = with_ctes(*BASE, body="""
SELECT CAST(year(fecha_iniciado) AS INTEGER) AS anio, CAST(month(fecha_iniciado) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS iniciados, CAST(count(fecha_asignado) AS BIGINT) AS asignados,
       CAST(count(fecha_recogido) AS BIGINT) AS recogidos, CAST(count(fecha_entregado) AS BIGINT) AS entregados,
       CAST(count(fecha_cerrado) AS BIGINT) AS cerrados,
       CAST(count(*) FILTER (WHERE cantidad_novedades > 0) AS BIGINT) AS con_novedad
FROM snapshot WHERE fecha_iniciado IS NOT NULL GROUP BY ALL ORDER BY anio, mes""")


# Loading jobs and streams ---------------------------------------------------------------

def _source_extract() -> str:
    from estrella.sources.schemas import SOURCE_SCHEMAS
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tabla, CAST(count(*) AS BIGINT) AS filas, CAST({len(s.fields)} AS INTEGER) AS columnas FROM {t}"
        for t, s in SOURCE_SCHEMAS.items())


SOURCE_EXTRACT_SQL = _source_extract()

_FACT_SETS = (*BASE, _service_fact("hora", False), _service_fact("dia", False), _incident_fact(False))
_DIM_COUNTS = [("dim_fecha", "dim_fecha"), ("dim_hora", "dim_hora"), ("dim_cliente", "dim_cliente"),
               ("dim_mensajero", "dim_mensajero"), ("dim_sede", "dim_sede"), ("dim_novedad", "dim_novedad"),
               ("dim_estado", "dim_estado")]
_FACT_COUNTS = [("hecho_entrega_acumulado", "snapshot"), ("hecho_entrega_servicio_hora", "fact_hourly"),
                ("hecho_entrega_servicio_diaria", "fact_daily"), ("hecho_novedades_servicio", "fact_incident")]


def _counts(pairs) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM {cte}"
                                for t, cte in pairs)


WAREHOUSE_REFRESH_SQL = with_ctes(*_FACT_SETS, body=_counts(_DIM_COUNTS + _FACT_COUNTS))
DIMENSION_REFRESH_SQL = with_ctes(DIMENSION_CTES, body=_counts(_DIM_COUNTS))
FACT_REFRESH_SQL = with_ctes(*_FACT_SETS, body=_counts(_FACT_COUNTS))

STATUS_LOG_APPEND_SQL = "SELECT id, servicio_id, estado_id, fecha, hora, registrado FROM estado_servicio"

_SNAPSHOT_BODY = ", ".join(
    ["servicio_id"] + [f"fecha_{m}, hora_{m}" for m, _, _ in _MILESTONE_TS]
    + [f"tiempo_{p}" for p in ["asignacion", "total_novedades", "recogida", "entrega", "cierre"]]
    + ["cantidad_novedades"])

SNAPSHOT_INCREMENTAL_MERGE_SQL = with_ctes(*BASE, body=f"SELECT {_SNAPSHOT_BODY} FROM snapshot")
SNAPSHOT_STREAM_SQL = SNAPSHOT_INCREMENTAL_MERGE_SQL

STATUS_LOG_STREAM_INGEST_SQL = ("SELECT id, servicio_id, estado_id, ts, registrado FROM (\n"
                                + STATUS_LOG_CLEAN_SQL + "\n) c WHERE motivo IS NULL")

INCIDENT_STREAM_FREQUENCY_SQL = INCIDENT_FREQUENCY_NORMALIZED_SQL

HOURLY_STATUS_STREAM_SQL = with_ctes(_TIMED, body="""
SELECT date_trunc('hour', ts) AS ventana_inicio, estado_id, CAST(count(*) AS BIGINT) AS filas
FROM timed WHERE registrado <= date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 48 HOUR
GROUP BY ALL ORDER BY ventana_inicio, estado_id""")


# Customers: every pair of linked records first, then the closure of the pairs.
CUSTOMER_MASTER_SQL = """
WITH RECURSIVE valores AS (
  SELECT cliente_id, 'nit' AS clase, regexp_replace(nit_cliente, '[^0-9]', '', 'g') AS valor FROM cliente
  UNION ALL SELECT cliente_id, 'email', lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM cliente
), pares AS (
  SELECT DISTINCT a.cliente_id AS a, b.cliente_id AS b FROM valores a JOIN valores b USING (clase, valor) WHERE valor <> ''
), alcance AS (
  SELECT cliente_id AS a, cliente_id AS b FROM cliente
  UNION SELECT alcance.a, pares.b FROM alcance JOIN pares ON pares.a = alcance.b
), grupos AS (SELECT a AS cliente_id, min(b) AS maestro_id FROM alcance GROUP BY a),
uso AS (SELECT cliente_id, count(*) AS n FROM servicio GROUP BY cliente_id)
SELECT maestro_id, count(*) AS registros,
""" + ",\n".join(
    f"  arg_min({c}, cliente_id) FILTER (regexp_matches({c}::VARCHAR, '\\S')) AS {c}" for c in
    ["nombre", "nit_cliente", "tipo_cliente_id", "sector", "email", "telefono", "direccion", "nombre_contacto", "ciudad_id"]) + """,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS servicios
FROM cliente JOIN grupos USING (cliente_id) LEFT JOIN uso USING (cliente_id) GROUP BY maestro_id"""

_EVENTS = f"""eventos AS (
  SELECT id, servicio_id, estado_id, CAST(epoch(fecha + CAST(left(hora, 8) AS TIME)) AS BIGINT) AS s
  FROM estado_servicio WHERE fecha IS NOT NULL AND regexp_matches(hora, {TIME_OK})
)"""

INCIDENT_STATUS_MATCH_SQL = with_ctes(_EVENTS, body="""
SELECT n.id AS novedad_id, n.servicio_id, e.id AS estado_servicio_id,
       CAST(epoch(date_trunc('second', n.fecha_novedad)) AS BIGINT) - e.s AS desfase_segundos
FROM novedad_servicio n LEFT JOIN eventos e ON e.servicio_id = n.servicio_id AND e.estado_id = 3
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY abs(desfase_segundos), e.s, e.id) = 1""")

# Busy time: what each service adds after the latest end of those that started before it.
COURIER_UTILIZATION_DAILY_SQL = with_ctes(_EVENTS, """tramos AS (
  SELECT v.id, v.mensajero_id, min(s) FILTER (estado_id = 2) AS a, min(s) FILTER (estado_id = 5) AS b
  FROM eventos e JOIN servicio v ON v.id = e.servicio_id WHERE v.mensajero_id IS NOT NULL GROUP BY ALL HAVING b > a
), dias AS (
  SELECT mensajero_id, d, greatest(a, d * 86400) AS a, least(b, (d + 1) * 86400) AS b
  FROM (SELECT *, unnest(range(a // 86400, (b - 1) // 86400 + 1)) AS d FROM tramos)
), previos AS (
  SELECT *, max(b) OVER (PARTITION BY mensajero_id, d ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fin,
    (SELECT count(*) FROM dias o WHERE o.mensajero_id = dias.mensajero_id AND o.d = dias.d AND o.a <= dias.a AND o.b > dias.a) AS n
  FROM dias
)""", body="""
SELECT mensajero_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS fecha, count(*) AS servicios,
       CAST(sum(greatest(0, b - greatest(a, coalesce(fin, a)))) AS BIGINT) AS segundos_ocupado, max(n) AS maximo_simultaneo
FROM previos GROUP BY mensajero_id, d""")

QUERY_RESULT_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY servicio_id NULLS LAST, fecha NULLS LAST, hora NULLS LAST, estado_id NULLS LAST) - 1
         AS key_servicio_estados,
       servicio_id, cliente_id, mensajero_id AS mensajero_inicial_id, estado_id, fecha AS fecha_estado, hora AS hora_estado
FROM estado_servicio e JOIN servicio s ON s.id = e.servicio_id"""


STATUS_PATH_FREQUENCY_SQL = with_ctes(_EVENTS, """rutas AS (
  SELECT servicio_id, string_agg(estado_id, '>' ORDER BY s, estado_id) AS ruta, max(s) - min(s) AS segundos
  FROM (SELECT DISTINCT * FROM eventos) WHERE servicio_id IN (SELECT id FROM servicio) GROUP BY servicio_id
)""", body="""
SELECT ruta, count(*) AS servicios, median(segundos) AS mediana_segundos FROM rutas GROUP BY ruta ORDER BY servicios DESC""")

STALLED_SERVICES_SQL = """
WITH pasos AS (
  SELECT servicio_id, registrado AS desde, max(estado_id) AS estado_id,
         lead(registrado) OVER (PARTITION BY servicio_id ORDER BY registrado) AS siguiente
  FROM estado_servicio GROUP BY servicio_id, registrado),
cierres AS (SELECT servicio_id, min(registrado) AS cierre FROM estado_servicio WHERE estado_id = 6 GROUP BY servicio_id)
SELECT servicio_id, desde, estado_id
FROM pasos LEFT JOIN cierres USING (servicio_id)
WHERE servicio_id IN (SELECT id FROM servicio) AND (cierre IS NULL OR desde < cierre)
  AND coalesce(siguiente, (SELECT max(registrado) FROM estado_servicio)) > desde + INTERVAL 24 HOUR"""
