"""Ready-to-run jobs: each reads the courier sources from a folder and returns its result.

Every function takes ``(spark, source_dir)``; the folder holds one Parquet file
per source table (``<table>.parquet``). Jobs that publish tables write under the
session's warehouse folder unless a ``root`` is given.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.operators import quality
from estrella.plans import (checks, customers, facts, feeds, forecasts, incident_types, insights, operations,
                            profiles, refresh, reports, snapshot)
from estrella.plans.warehouse import CourierWarehouse
from estrella.session import scratch_table_path, warehouse_root
from estrella.sources.readers import read_sources, scan_table
from estrella.sources.sinks import TableStore


def _wh(spark: SparkSession, source_dir: str, load_date=None) -> CourierWarehouse:
    return CourierWarehouse.from_folder(spark, source_dir, load_date)


def _report_wh(spark: SparkSession, source_dir: str) -> CourierWarehouse:
    """Facts for a report: read once, never stored, and without keys of their own."""
    return CourierWarehouse.from_folder(spark, source_dir, numbered=False)


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store for warehouses built from ``source_dir``, in the session warehouse."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", source_dir.strip("/"))
    return TableStore(spark, f"{warehouse_root(spark)}/{slug}")


def _publish(spark: SparkSession, source_dir: str, df: DataFrame, table: str) -> DataFrame:
    return warehouse_store(spark, source_dir).replace(df, table)


def dim_customer(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).dim_cliente, "dim_cliente")


def dim_courier(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).dim_mensajero, "dim_mensajero")


def dim_branch(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).dim_sede, "dim_sede")


def dim_incident(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).dim_novedad, "dim_novedad")


def dim_status(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).dim_estado, "dim_estado")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir).dim_fecha, "dim_fecha")


def dim_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir).dim_hora, "dim_hora")


def fact_snapshot(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir, load_date).snapshot, "hecho_entrega_acumulado")


def _stored_snapshot_fact(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Publish the snapshot, then build the hourly or daily fact from the stored copy."""
    w = _wh(spark, source_dir)
    stored = _publish(spark, source_dir, w.snapshot, "hecho_entrega_acumulado")
    if kind == "hourly":
        return _publish(spark, source_dir, facts.fact_hourly(stored, w.dim_cliente, w.dim_sede),
                        "hecho_entrega_servicio_hora")
    return _publish(spark, source_dir, facts.fact_daily(stored, w.dim_fecha, w.dim_cliente, w.dim_sede),
                    "hecho_entrega_servicio_diaria")


def fact_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_snapshot_fact(spark, source_dir, "hourly")


def fact_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_snapshot_fact(spark, source_dir, "daily")


def fact_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, _wh(spark, source_dir).incident("customer"), "hecho_novedades_servicio")


def fact_hourly_own_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).hourly("own")


def fact_daily_own_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).daily("own")


def fact_incident_own_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).incident("own")


def monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.monthly_demand(w.daily(), w.dim_fecha)


def weekday_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.weekday_demand(w.daily(), w.dim_fecha)


def hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.hourly_load(w.hourly(), w.dim_hora)


def customer_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.customer_monthly(w.hourly(), w.dim_fecha, w.dim_cliente)


def courier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.courier_scorecard(w.snapshot, w.dim_mensajero)


def top_branch_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.top_branch_per_customer(w.hourly(), w.dim_cliente, w.dim_sede)


def top_branch_own_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.top_branch_per_customer(w.hourly("own"), w.dim_cliente, w.dim_sede)


def cycle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cycle_time(_body(spark, source_dir))


def phase_bottleneck(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.phase_bottleneck(_body(spark, source_dir))


def incident_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.incident_frequency(w.incident(), w.dim_novedad)


def incident_frequency_own_service(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.incident_frequency(w.incident("own"), w.dim_novedad)


def customer_branch_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.customer_branch_volume(w.daily(), w.dim_cliente, w.dim_sede)


def incident_impact_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.incident_impact_iqr(_body(spark, source_dir))


def weekday_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return reports.weekday_reconciliation(w.daily(), w.dim_fecha)


# Data-quality checks ---------------------------------------------------------------

def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.null_profile(read_sources(spark, source_dir))


def distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.distinct_profile(scan_table(spark, source_dir, "estado_servicio"))


def value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.value_distribution(scan_table(spark, source_dir, "estado_servicio"))


def repeated_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.repeated_states(scan_table(spark, source_dir, "estado_servicio"),
                                  scan_table(spark, source_dir, "servicio"))


def busiest_entity_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.busiest_entity_trace(scan_table(spark, source_dir, "estado_servicio"))


def milestone_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.milestone_completeness(_body(spark, source_dir))


def sequence_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sequence_violations(_body(spark, source_dir))


def top_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.top_durations(_body(spark, source_dir))


def lookup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    steps = snapshot.snapshot_lookups(snapshot.service_milestones(w.src["servicio"], w.src["estado_servicio"]),
                                      w.dim_fecha, w.dim_cliente, w.dim_mensajero, w.dim_hora)
    return quality.row_counts(list(zip(["antes", "fecha", "cliente", "mensajero", "hora"], steps)))


def range_and_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.range_and_sample(scan_table(spark, source_dir, "estado_servicio"))


def source_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_reference_check(read_sources(spark, source_dir))


def duplicate_status_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated row ids; the extra copies are published apart from a log with each id once."""
    return refresh.quarantine_copies(scan_table(spark, source_dir, "estado_servicio"),
                                     warehouse_store(spark, source_dir))


def late_status_rows(spark: SparkSession, source_dir: str, limite_horas: float = 24) -> DataFrame:
    return checks.late_status_rows(scan_table(spark, source_dir, "estado_servicio"), limite_horas)


def status_log_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the log once; passing and rejected rows are published as two tables."""
    src = read_sources(spark, source_dir, ["estado_servicio", "servicio", "estado"])
    return refresh.publish_clean_log(src["estado_servicio"], src["servicio"], src["estado"],
                                     warehouse_store(spark, source_dir))


def customer_tax_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_tax_id_duplicates(scan_table(spark, source_dir, "cliente"))


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations in all eleven tables, each built and written once, as several rules read it."""
    built = {}
    for name, df in _wh(spark, source_dir).tables().items():
        path = scratch_table_path(spark, name)
        df.write.parquet(path)
        built[name] = spark.read.parquet(path)
    return checks.warehouse_constraint_check(built)


# Further analyses ------------------------------------------------------------------

def _milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["servicio", "estado_servicio"])
    return snapshot.service_milestones(src["servicio"], src["estado_servicio"])


def _body(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["servicio", "estado_servicio"])
    return snapshot.snapshot_body(src["servicio"], src["estado_servicio"])


def courier_active_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.courier_active_monthly(spark, scan_table(spark, source_dir, "mensajero"))


def city_monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["cliente", "ciudad", "departamento"])
    return insights.city_monthly_demand(_milestones(spark, source_dir), src["cliente"], src["ciudad"],
                                        src["departamento"])


def customer_type_cycle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return insights.customer_type_cycle_time(w.snapshot, w.dim_cliente)


def phase_percentiles_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.phase_percentiles_monthly(_body(spark, source_dir))


def phase_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.phase_quantiles_approx(_body(spark, source_dir))


def assignment_time_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.assignment_time_by_hour(_body(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.monthly_growth(spark, _milestones(spark, source_dir))


def city_courier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _report_wh(spark, source_dir)
    return insights.city_courier_performance(w.snapshot, w.dim_mensajero)


def events_milestone_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.events_milestone_pivot(spark.read.parquet(f"{source_dir.rstrip('/')}/events.parquet"))


def incident_frequency_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.incident_frequency_normalized(scan_table(spark, source_dir, "novedad_servicio"))


def courier_daily_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.courier_daily_workload(_milestones(spark, source_dir),
                                           scan_table(spark, source_dir, "novedad_servicio"))


def open_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.open_backlog_daily(spark, _milestones(spark, source_dir))


def status_dwell_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.status_dwell_time(scan_table(spark, source_dir, "estado_servicio"),
                                      scan_table(spark, source_dir, "servicio"))


def courier_incident_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["mensajero", "servicio", "novedad_servicio"])
    return insights.courier_incident_rate(src["mensajero"], src["servicio"], src["novedad_servicio"])


def branch_weekday_hour_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.branch_weekday_hour_load(_milestones(spark, source_dir))


def customer_churn_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_churn_monthly(_milestones(spark, source_dir))


def courier_tenure_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.courier_tenure_performance(_milestones(spark, source_dir),
                                               scan_table(spark, source_dir, "mensajero"))


def branch_sla_breaches_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.branch_sla_breaches_daily(_milestones(spark, source_dir),
                                              scan_table(spark, source_dir, "sede"))


def incident_type_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.incident_type_monthly(scan_table(spark, source_dir, "novedad_servicio"))


def service_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.service_funnel_monthly(_body(spark, source_dir))


def courier_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.courier_distinct_customers_approx(scan_table(spark, source_dir, "servicio"))


def daily_distinct_services_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.daily_distinct_services_approx(scan_table(spark, source_dir, "estado_servicio"))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master records of customers; ``cliente_maestro`` stores which ids belong together."""
    src = read_sources(spark, source_dir, ["cliente", "servicio"])
    ids = _publish(spark, source_dir, customers.master_ids(src["cliente"]), "cliente_maestro")
    return customers.customer_master(src["cliente"], src["servicio"], ids)


def incident_status_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.incident_status_match(scan_table(spark, source_dir, "novedad_servicio"),
                                            scan_table(spark, source_dir, "estado_servicio"))


def courier_utilization_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.courier_utilization_daily(_milestones(spark, source_dir))


def status_path_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.status_path_frequency(scan_table(spark, source_dir, "servicio"),
                                            scan_table(spark, source_dir, "estado_servicio"))


def status_log_rolling_profile(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Store the profile of each date of the status log, then add up those of every span of days."""
    path = f"{warehouse_store(spark, source_dir).root}/perfil_estado_servicio"
    profiles.add_profiles(scan_table(spark, source_dir, "estado_servicio"), path)
    return profiles.rolling_profile(spark, path, days)


def city_demand_forecast(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
    """Expected services per branch city and day for four weeks; ``first_day`` says from when."""
    src = read_sources(spark, source_dir, ["sede", "ciudad"])
    return forecasts.city_demand_forecast(_milestones(spark, source_dir), src["sede"], src["ciudad"], **parameters)


def delivery_time_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.delivery_time_promise(_milestones(spark, source_dir))


def incident_type_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted incident types; ``novedad_servicio_completa`` stores the incidents with missing types filled."""
    predicted = incident_types.predict_types(scan_table(spark, source_dir, "novedad_servicio"))
    stored = _publish(spark, source_dir, incident_types.fill_types(predicted), "novedad_servicio_completa")
    return stored.select("id", F.col("tipo_registrado").alias("tipo_novedad_id"), "tipo_predicho")


# Loading jobs ----------------------------------------------------------------------

def source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.source_extract(spark, source_dir, f"{warehouse_store(spark, source_dir).root}/_staging")


def query_result_table(spark: SparkSession, source_dir: str, query: str = feeds.SERVICE_HISTORY_QUERY,
                       table: str = "servicio_estados") -> DataFrame:
    """Store the result of a SQL query over the sources as a table of its own."""
    return feeds.query_result_table(warehouse_store(spark, source_dir), read_sources(spark, source_dir), query, table)


def warehouse_refresh(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return refresh.warehouse_refresh(spark, read_sources(spark, source_dir), warehouse_store(spark, source_dir),
                                     load_date)


def dimension_refresh(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    return refresh.dimension_refresh(spark, read_sources(spark, source_dir), warehouse_store(spark, source_dir),
                                     load_date)


def fact_refresh(spark: SparkSession, source_dir: str, load_date=None) -> DataFrame:
    """Rebuild the facts against the dimensions already published for ``source_dir``."""
    return refresh.fact_refresh(spark, read_sources(spark, source_dir), warehouse_store(spark, source_dir),
                                     load_date)


# Streams ----------------------------------------------------------------------------

def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_store(spark, source_dir).root}/_streams/{name}-{uuid.uuid4().hex[:12]}"


def status_log_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status log into clean and quarantine tables; return the clean table."""
    from estrella.streaming import ingest

    root = _stream_root(spark, source_dir, "ingest")
    src = read_sources(spark, source_dir, ["servicio", "estado"])
    ingest.ingest_status_log(spark, source_dir, src["servicio"], src["estado"], root)
    return ingest.clean_table(spark, root)


def snapshot_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the snapshot current from the status log read as a stream; return it."""
    from estrella.streaming import snapshot as stream_snapshot

    root = _stream_root(spark, source_dir, "snapshot")
    stream_snapshot.start_empty(spark, root)
    stream_snapshot.maintain_snapshot(spark, source_dir, scan_table(spark, source_dir, "servicio"), root)
    return stream_snapshot.snapshot_table(spark, root)


def incident_stream_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts per normalised incident description from the incident log as a stream."""
    from estrella.streaming import incidents

    root = _stream_root(spark, source_dir, "incidents")
    incidents.count_incident_descriptions(spark, source_dir, root)
    return incidents.counts_table(spark, root)


def hourly_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status rows per event-time hour and code from the log as a stream, late rows left out."""
    from estrella.streaming import hourly

    root = _stream_root(spark, source_dir, "hourly")
    hourly.count_status_hours(spark, source_dir, root)
    return hourly.hourly_table(spark, root)


def stalled_service_stream(spark: SparkSession, source_dir: str, limite_horas: int = 24) -> DataFrame:
    """Open services without a further status for more than ``limite_horas``, from the log as a stream."""
    from estrella.streaming import stalls

    root = _stream_root(spark, source_dir, "stalls")
    stalls.watch_services(spark, source_dir, scan_table(spark, source_dir, "servicio"), root, limite_horas)
    return stalls.alerts_table(spark, root)
