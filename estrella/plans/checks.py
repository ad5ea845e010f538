"""Data-quality checks of the courier sources and the built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.functions.clock import event_seconds, seconds_to_ntz, valid_time_of_day
from estrella.functions.text import digits_only
from estrella.operators import quality
from estrella.plans.model import CONTRACTS

# The references between source tables: (table, column, referenced table, referenced key).
SOURCE_REFERENCES = [
    ("ciudad", "departamento_id", "departamento", "departamento_id"),
    ("cliente", "tipo_cliente_id", "tipo_cliente", "tipo_cliente_id"),
    ("cliente", "ciudad_id", "ciudad", "ciudad_id"),
    ("sede", "ciudad_id", "ciudad", "ciudad_id"),
    ("mensajero", "ciudad_operacion_id", "ciudad", "ciudad_id"),
    ("servicio", "cliente_id", "cliente", "cliente_id"),
    ("servicio", "mensajero_id", "mensajero", "id"),
    ("servicio", "sede_id", "sede", "sede_id"),
    ("estado_servicio", "servicio_id", "servicio", "id"),
    ("estado_servicio", "estado_id", "estado", "id"),
    ("novedad_servicio", "mensajero_id", "mensajero", "id"),
    ("novedad_servicio", "servicio_id", "servicio", "id"),
]

# Reasons a status row is rejected, in the order they are checked.
REJECT_REASONS = ["fecha_nula", "hora_invalida", "estado_desconocido", "servicio_desconocido"]


def unique_log_rows(estado_servicio: DataFrame) -> DataFrame:
    """The status log with each row id once (copies of an id are identical)."""
    return estado_servicio.dropDuplicates(["id"])


def _with_event_time(rows: DataFrame) -> DataFrame:
    """The rows with a valid event time, as ``ts`` (timestamp_ntz)."""
    timed = rows.withColumn("ts_s", event_seconds(F.col("fecha"), F.col("hora")))
    return timed.where(F.col("ts_s").isNotNull()).withColumn("ts", seconds_to_ntz(F.col("ts_s")))


def timed_log_rows(estado_servicio: DataFrame) -> DataFrame:
    """Distinct log rows with a valid event time, as ``ts`` (timestamp_ntz)."""
    return _with_event_time(unique_log_rows(estado_servicio))


def clean_status_log(estado_servicio: DataFrame, servicio: DataFrame, estado: DataFrame) -> DataFrame:
    """One row per log id with its event time and the first reason it is rejected, if any.

    The two reference tests are left-outer joins against the distinct keys of
    the services and the status catalogue.
    """
    rows = unique_log_rows(estado_servicio)
    codes = estado.select(F.col("id").alias("_code")).distinct()
    services = servicio.select(F.col("id").alias("_svc")).distinct()
    joined = (rows.join(codes, rows["estado_id"] == codes["_code"], "left")
              .join(services, rows["servicio_id"] == services["_svc"], "left"))
    secs = event_seconds(F.col("fecha"), F.col("hora"))
    motivo = (F.when(F.col("fecha").isNull(), F.lit(REJECT_REASONS[0]))
              .when(~valid_time_of_day(F.col("hora")), F.lit(REJECT_REASONS[1]))
              .when(F.col("_code").isNull(), F.lit(REJECT_REASONS[2]))
              .when(F.col("_svc").isNull(), F.lit(REJECT_REASONS[3])))
    return joined.select("id", "servicio_id", "estado_id", seconds_to_ntz(secs).alias("ts"),
                         "registrado", motivo.alias("motivo"))


def duplicate_status_rows(estado_servicio: DataFrame) -> DataFrame:
    """Row ids written more than once, with their number of copies."""
    return (estado_servicio.groupBy("id")
            .agg(F.first("servicio_id").alias("servicio_id"), F.first("estado_id").alias("estado_id"),
                 F.count(F.lit(1)).alias("copias"))
            .where(F.col("copias") > 1))


def extra_copies(estado_servicio: DataFrame) -> DataFrame:
    """The copies beyond the first of every repeated row id (to quarantine)."""
    dup = duplicate_status_rows(estado_servicio)
    return (estado_servicio.join(dup.select("id", "copias"), "id")
            .select(*estado_servicio.columns, (F.col("copias") - 1).alias("copias_extra"))
            .dropDuplicates(["id"]))


def late_status_rows(estado_servicio: DataFrame, limite_horas: float = 24) -> DataFrame:
    """Rows written more than ``limite_horas`` after the time they record, with the delay."""
    rows = timed_log_rows(estado_servicio)
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("registrado"))
    return (rows.withColumn("_us", micros).where(F.col("_us") > F.lit(int(limite_horas * 3_600_000_000)))
            .select("id", "servicio_id", "estado_id", "ts", "registrado",
                    (F.col("_us") / F.lit(3_600_000_000.0)).alias("retraso_horas")))


def source_reference_check(src: dict[str, DataFrame]) -> DataFrame:
    """Orphan and NULL counts of the twelve references between source tables."""
    parts = [quality.reference_orphans(src[t], c, src[ref], key)
             .select(F.lit(t).alias("tabla"), F.lit(c).alias("columna"), F.lit(ref).alias("referencia"),
                     "huerfanos", "nulos")
             for t, c, ref, key in SOURCE_REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def customer_tax_id_duplicates(cliente: DataFrame) -> DataFrame:
    """Customers sharing one tax id once punctuation is removed."""
    keyed = cliente.select(digits_only(F.col("nit_cliente")).alias("nit"), "cliente_id") \
        .where(F.col("nit").isNotNull())
    return (keyed.groupBy("nit").agg(F.count(F.lit(1)).alias("clientes"),
                                     F.array_sort(F.collect_list("cliente_id")).alias("cliente_ids"))
            .where(F.col("clientes") >= 2).orderBy("nit"))


def null_profile(src: dict[str, DataFrame]) -> DataFrame:
    return quality.null_profile(src)


def distinct_profile(estado_servicio: DataFrame) -> DataFrame:
    return quality.distinct_profile(estado_servicio, {"servicios": "servicio_id", "ids": "id"})


def value_distribution(estado_servicio: DataFrame) -> DataFrame:
    return quality.value_distribution(estado_servicio, "estado_id", "n")


def repeated_states(estado_servicio: DataFrame, servicio: DataFrame) -> DataFrame:
    """Per status code, services of the catalogue that logged it under several row ids."""
    per = (estado_servicio.groupBy("servicio_id", "estado_id")
           .agg(F.count_distinct("id").alias("_n")).where(F.col("_n") > 1))
    known = per.join(servicio.select(F.col("id").alias("servicio_id")), "servicio_id", "left_semi")
    return (known.groupBy("estado_id").agg(F.count(F.lit(1)).alias("servicios")).orderBy("estado_id"))


def busiest_entity_trace(estado_servicio: DataFrame) -> DataFrame:
    return quality.busiest_entity_trace(
        estado_servicio, "servicio_id",
        [F.asc_nulls_last("fecha"), F.asc_nulls_last("hora"), F.asc("id")])


MILESTONE_ITEMS = ["iniciado", "asignado", "novedad", "recogido", "entregado", "cerrado"]


def milestone_completeness(snapshot: DataFrame) -> DataFrame:
    return quality.presence_profile(snapshot, [(m, f"fecha_{m}", f"hora_{m}") for m in MILESTONE_ITEMS])


ORDERED_MILESTONES = ["iniciado", "asignado", "recogido", "entregado", "cerrado"]


def sequence_violations(snapshot: DataFrame) -> DataFrame:
    steps = [(m, F.when(F.col(f"fecha_{m}").isNotNull() & F.col(f"hora_{m}").isNotNull(),
                        seconds_to_ntz(event_seconds(F.col(f"fecha_{m}"), F.col(f"hora_{m}")))))
             for m in ORDERED_MILESTONES]
    return quality.order_violations(snapshot, "servicio_id", steps)


DURATION_COLUMNS = ["tiempo_asignacion", "tiempo_total_novedades", "tiempo_recogida",
                    "tiempo_entrega", "tiempo_cierre"]


def top_durations(snapshot: DataFrame, k: int = 5) -> DataFrame:
    return quality.top_values(snapshot, DURATION_COLUMNS, k)


def range_and_sample(estado_servicio: DataFrame, k: int = 3) -> DataFrame:
    """Per status code, its time range and ``k`` earliest rows; repeated rows need no removal first."""
    rows = _with_event_time(estado_servicio)
    sample = quality.earliest_per_group(rows.select("estado_id", "id", "servicio_id", "ts"),
                                        "estado_id", "ts", "id", k)
    return sample.select("estado_id", "id", "servicio_id", "ts", "min_ts", "max_ts").orderBy(
        "estado_id", "ts", "id")


def warehouse_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse DDL: keys, NOT NULL, text lengths and references.

    Only the tables given are checked; their references must be among them.
    """
    parts = []
    for name, contract in CONTRACTS.items():
        if name not in tables:
            continue
        refs = {col: tables[dim].select(col) for col, dim in contract.references.items()}
        parts.append(quality.constraint_violations(name, tables[name], contract.key, contract.not_null,
                                                   contract.lengths, refs))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

