"""Bring a published warehouse up to date with newly arrived source rows.

Only what the arrivals can change is built again: dimension rows that arrived or that name
an arrived catalogue row, services with new status rows or with a customer, courier or
branch that was unknown before, and incidents of new services or customers. These rows are
compared with the stored ones. A stored row keeps its surrogate key, a new one gets a key
above all stored keys, and a table without differences is not written at all.

All changed tables are checked and then published in one commit. A run that stops before
it leaves the earlier tables readable, and can be run again; arrivals that are already in
the warehouse change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.operators.conform import today
from estrella.plans import dimensions, facts, snapshot
from estrella.plans.model import CONTRACTS, WAREHOUSE_TABLES
from estrella.plans.refresh import MissingDimensions, validate_tables
from estrella.session import scratch_table_path
from estrella.sources.sinks import TableStore, new_version

NEW, REMOVED, CHANGED = "nueva", "eliminada", "cambiada"
REPORT_SCHEMA = T.StructType([T.StructField("tabla", T.StringType(), False)]
                             + [T.StructField(c, T.LongType(), False)
                                for c in ("filas", "nuevas", "eliminadas", "cambiadas")])


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result that several steps read."""
    path = scratch_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _named(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is one of ``ids``."""
    return rows.join(ids.select(F.col("_id").alias(column)), column, "left_semi").select(*rows.columns)


def _all_ids(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).where(F.col("_id").isNotNull()).distinct()


def row_changes(stored: DataFrame, fresh: DataFrame, ids: DataFrame, match: str, key: str) -> DataFrame:
    """How the rows of ``ids`` differ from their stored versions; ``_cambio`` says in what way.

    ``match`` identifies a row in both tables. ``fresh`` is numbered from 1, and its new rows are
    moved above the largest stored key. The load date is not compared.
    """
    last = stored.agg(F.max(key)).first()[0] or 0
    old = _named(stored, match, ids).select(F.col(match).alias("_id"), F.struct(*stored.columns).alias("_old"))
    new = fresh.select(F.col(match).alias("_id"), F.struct(*stored.columns).alias("_new"))
    differs = reduce(lambda a, b: a | b, [~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
                                          for c in stored.columns if c not in (key, "saved")])
    change = (F.when(F.col("_new").isNull(), REMOVED).when(F.col("_old").isNull(), NEW).when(differs, CHANGED))
    values = [F.coalesce(F.col(f"_old.{c}"), F.col(f"_new.{c}") + last).alias(c) if c == key
              else F.when(F.col("_new").isNull(), F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c)
              for c in stored.columns]
    return old.join(new, "_id", "full").select(*values, change.alias("_cambio")).where(F.col("_cambio").isNotNull())


def incident_changes(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Changed and added rows of the incident fact, for the incidents in ``fresh``.

    An incident has one row per service, and these rows differ in nothing but their keys. So
    stored rows take over the incident's present values, and only as many rows are added as
    the incident has more services than stored rows. ``fresh`` is numbered incident by incident.
    """
    incident = "key_dim_novedad"
    last = stored.agg(F.max(key)).first()[0] or 0
    values = [c for c in stored.columns if c not in (key, incident)]
    present = fresh.groupBy(incident).agg(F.min(key).alias("_first"), F.first(F.struct(*values)).alias("_new"))
    rows = stored.join(present, incident)
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in values if c != "saved"])
    changed = rows.where(differs).select(key, incident, "_new.*", F.lit(CHANGED).alias("_cambio"))
    had = rows.groupBy(incident).agg(F.count("*").alias("_had"))
    added = (fresh.join(present.select(incident, "_first"), incident).join(had, incident, "left")
             .where(F.col(key) - F.col("_first") >= F.coalesce("_had", F.lit(0)))
             .withColumn(key, F.col(key) + last).withColumn("_cambio", F.lit(NEW)))
    columns = [*stored.columns, "_cambio"]
    return changed.select(*columns).unionByName(added.select(*columns))


class _Update:
    """Tables of one run: the published ones, replaced by new versions where rows differ."""

    def __init__(self, store: TableStore):
        self.store, self.version = store, new_version()
        self.paths, self.staged = store.current(), {}
        missing = [t for t in WAREHOUSE_TABLES if t not in self.paths]
        if missing:
            raise MissingDimensions(f"nothing to update, tables not published: {', '.join(missing)}")
        self.tables = {t: store.spark.read.parquet(self.paths[t]) for t in WAREHOUSE_TABLES}
        self.counts = {t: {} for t in WAREHOUSE_TABLES}

    def apply(self, table: str, changes: DataFrame, match: str) -> DataFrame:
        """Stage a new version of ``table`` if any row differs; return the stored changes."""
        changes = _written(changes, f"changes-{table}")
        self.counts[table] = {r["_cambio"]: r["count"] for r in changes.groupBy("_cambio").count().collect()}
        if self.counts[table]:
            kept = self.tables[table].join(changes.select(match), match, "left_anti")
            merged = kept.unionByName(changes.where(F.col("_cambio") != REMOVED).drop("_cambio"))
            self.staged[table] = self.store.stage(merged.select(*self.tables[table].columns), table, self.version)
            self.tables[table] = self.store.spark.read.parquet(self.staged[table])
        return changes

    def report(self) -> DataFrame:
        rows = [(t, self.tables[t].count(), *[self.counts[t].get(c, 0) for c in (NEW, REMOVED, CHANGED)])
                for t in WAREHOUSE_TABLES]
        return self.store.spark.createDataFrame(rows, REPORT_SCHEMA)


def _affected(src: dict[str, DataFrame], arrivals: dict[str, DataFrame], table: str, key: str,
              references: dict[str, DataFrame | None]) -> DataFrame | None:
    """Ids of rows that arrived or that name an affected row of another source; None if there can't be any."""
    parts = [arrivals[table].select(F.col(key).alias("_id"))] if table in arrivals else []
    parts += [_named(src[table], column, ids).select(F.col(key).alias("_id"))
              for column, ids in references.items() if ids is not None]
    return _all_ids(parts) if parts else None


def _update_dimensions(run: _Update, src: dict[str, DataFrame], arrivals: dict[str, DataFrame],
                       load_date) -> dict[str, DataFrame]:
    """Merge the affected dimension rows; return the ids that got or lost a key, by dimension."""
    departments = _affected(src, arrivals, "departamento", "departamento_id", {})
    cities = _affected(src, arrivals, "ciudad", "ciudad_id", {"departamento_id": departments})
    types = _affected(src, arrivals, "tipo_cliente", "tipo_cliente_id", {})
    sources = {
        "dim_cliente": ("cliente", "cliente_id", "cliente_id", {"ciudad_id": cities, "tipo_cliente_id": types},
                        lambda rows: dimensions.dim_customer(rows, src["tipo_cliente"], src["ciudad"], load_date)),
        "dim_mensajero": ("mensajero", "id", "mensajero_id", {"ciudad_operacion_id": cities},
                          lambda rows: dimensions.dim_courier(rows, src["ciudad"], load_date)),
        "dim_sede": ("sede", "sede_id", "sede_id", {"ciudad_id": cities},
                     lambda rows: dimensions.dim_branch(rows, src["ciudad"], src["departamento"], load_date)),
        "dim_novedad": ("novedad_servicio", "id", "novedad_id", {},
                        lambda rows: dimensions.dim_incident(rows, load_date)),
        "dim_estado": ("estado", "id", "estado_id", {}, lambda rows: dimensions.dim_status(rows, load_date)),
    }
    moved = {}
    for name, (table, key, match, references, build) in sources.items():
        ids = _affected(src, arrivals, table, key, references)
        if ids is None:
            continue
        changes = run.apply(name, row_changes(run.tables[name], build(_named(src[table], key, ids)), ids, match,
                                              CONTRACTS[name].key), match)
        moved[name] = changes.where(F.col("_cambio") != CHANGED).select(F.col(match).alias("_id"))
    return moved


def _update_service_facts(run: _Update, src: dict[str, DataFrame], arrivals: dict[str, DataFrame],
                          moved: dict[str, DataFrame], load_date) -> None:
    """Fold the affected services again from all of their status rows and merge their facts."""
    services, log = src["servicio"], src["estado_servicio"]
    parts = [arrivals[t].select(F.col(c).alias("_id")) for t, c in (("estado_servicio", "servicio_id"), ("servicio", "id"))
             if t in arrivals]
    # A service's branch is the one with its customer's id.
    parts += [_named(services, c, moved[d]).select(F.col("id").alias("_id"))
              for d, c in (("dim_cliente", "cliente_id"), ("dim_sede", "cliente_id"), ("dim_mensajero", "mensajero_id"))
              if d in moved]
    if not parts:
        return
    ids = _written(_all_ids(parts), "affected-services")
    dims = run.tables
    folded = snapshot.fact_snapshot(_named(services, "id", ids), _named(log, "servicio_id", ids), dims["dim_fecha"],
                                    dims["dim_cliente"], dims["dim_mensajero"], dims["dim_hora"], load_date)
    fresh = {"hecho_entrega_acumulado": folded,
             "hecho_entrega_servicio_hora": facts.fact_hourly(folded, dims["dim_cliente"], dims["dim_sede"], load_date),
             "hecho_entrega_servicio_diaria": facts.fact_daily(folded, dims["dim_fecha"], dims["dim_cliente"],
                                                               dims["dim_sede"], load_date)}
    for name, rows in fresh.items():
        run.apply(name, row_changes(run.tables[name], rows, ids, "servicio_id", CONTRACTS[name].key), "servicio_id")


def _update_incident_fact(run: _Update, src: dict[str, DataFrame], arrivals: dict[str, DataFrame],
                          moved: dict[str, DataFrame], load_date) -> None:
    """Merge the rows of incidents that are new or whose customer or services are."""
    parts = [moved[d] for d in ("dim_novedad", "dim_cliente") if d in moved]
    if "servicio" in arrivals:
        parts.append(arrivals["servicio"].select(F.col("cliente_id").alias("_id")))
    if not parts:
        return
    name, dims = "hecho_novedades_servicio", run.tables
    key = CONTRACTS[name].key
    fresh = facts.fact_incident(_named(src["novedad_servicio"], "id", _all_ids(parts)), src["servicio"],
                                dims["dim_fecha"], dims["dim_cliente"], dims["dim_novedad"], load_date)
    run.apply(name, incident_changes(run.tables[name], fresh, key), key)


def warehouse_update(spark: SparkSession, src: dict[str, DataFrame], arrivals: dict[str, DataFrame],
                     store: TableStore, load_date=None) -> DataFrame:
    """Update all eleven published tables; return their rows, and how many were added, removed and changed.

    ``src`` holds the complete sources, ``arrivals`` the rows of them that came since the last run,
    for those sources that have any. Sources grow: rows are added to them, or replaced under their
    id in the catalogues and entities, but not deleted.
    """
    load_date = load_date or today(spark)
    run = _Update(store)
    moved = _update_dimensions(run, src, arrivals, load_date)
    _update_service_facts(run, src, arrivals, moved, load_date)
    _update_incident_fact(run, src, arrivals, moved, load_date)
    if run.staged:
        validate_tables(run.tables)
        store.publish(run.staged, run.version)
    return run.report()
