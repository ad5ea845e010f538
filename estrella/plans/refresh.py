"""Loading jobs: source extract, warehouse refreshes, log appends and snapshot merges.

Publishing goes through :class:`~estrella.sources.sinks.TableStore`: every table
of a run is written to a new version folder, checked, and then made current by
one manifest commit. A run that fails or stops before that commit leaves the
previously published tables readable, and rerunning it rebuilds the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.operators.conform import today
from estrella.plans import checks, dimensions, facts, snapshot
from estrella.plans.model import DIMENSIONS, FACTS, WAREHOUSE_TABLES
from estrella.session import scratch_table_path
from estrella.sources.readers import scan_table
from estrella.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from estrella.sources.sinks import TableStore, load_append, load_replace, new_version

COUNT_SCHEMA = T.StructType([T.StructField("tabla", T.StringType(), False),
                             T.StructField("filas", T.LongType(), False)])


class ConstraintViolation(RuntimeError):
    """Built tables break the warehouse contract; nothing was published."""


def _counts(spark: SparkSession, paths: dict[str, str], order: list[str]) -> DataFrame:
    """Row counts of written tables, one small row per table (read from the written files)."""
    rows = [(t, spark.read.parquet(paths[t]).count()) for t in order if t in paths]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def source_extract(spark: SparkSession, source_dir: str, staging_root: str) -> DataFrame:
    """Copy the ten sources, with their explicit schemas, into one staging folder each.

    Reads are parallel over file splits (or JDBC ranges for database sources);
    each staged table replaces the previous copy. Returns rows and columns staged.
    """
    rows = []
    for table in SOURCE_TABLES:
        df = scan_table(spark, source_dir, table)
        path = f"{staging_root.rstrip('/')}/{table}"
        load_replace(df, path)
        rows.append((table, spark.read.parquet(path).count(), len(SOURCE_SCHEMAS[table].fields)))
    schema = T.StructType([T.StructField("tabla", T.StringType(), False),
                           T.StructField("filas", T.LongType(), False),
                           T.StructField("columnas", T.IntegerType(), False)])
    return spark.createDataFrame(rows, schema)


def validate_tables(tables: dict[str, DataFrame], only: list[str] | None = None) -> None:
    result = checks.warehouse_constraint_check(tables)
    if only is not None:
        result = result.where(F.col("tabla").isin(only))
    bad = result.where(F.col("violaciones") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['tabla']}.{r['regla']}={r['violaciones']}" for r in bad)
        raise ConstraintViolation(f"refresh not published; violations: {detail}")


def _stage_dimensions(spark, src, store: TableStore, version: str, load_date) -> dict[str, str]:
    built = dimensions.build_dimensions(spark, src, load_date)
    return {name: store.stage(built[name], name, version) for name in DIMENSIONS}


def _stage_facts(spark, src, dims: dict[str, DataFrame], store: TableStore, version: str,
                 load_date) -> dict[str, str]:
    """Write the snapshot once, then derive the hourly and daily facts from the stored copy."""
    paths = {}
    snap = snapshot.fact_snapshot(src["servicio"], src["estado_servicio"], dims["dim_fecha"],
                                  dims["dim_cliente"], dims["dim_mensajero"], dims["dim_hora"], load_date)
    paths["hecho_entrega_acumulado"] = store.stage(snap, "hecho_entrega_acumulado", version)
    stored = spark.read.parquet(paths["hecho_entrega_acumulado"])
    paths["hecho_entrega_servicio_hora"] = store.stage(
        facts.fact_hourly(stored, dims["dim_cliente"], dims["dim_sede"], load_date),
        "hecho_entrega_servicio_hora", version)
    paths["hecho_entrega_servicio_diaria"] = store.stage(
        facts.fact_daily(stored, dims["dim_fecha"], dims["dim_cliente"], dims["dim_sede"], load_date),
        "hecho_entrega_servicio_diaria", version)
    paths["hecho_novedades_servicio"] = store.stage(
        facts.fact_incident(src["novedad_servicio"], src["servicio"], dims["dim_fecha"], dims["dim_cliente"],
                            dims["dim_novedad"], load_date),
        "hecho_novedades_servicio", version)
    return paths


def warehouse_refresh(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                      load_date=None) -> DataFrame:
    """Rebuild all eleven tables from the sources, validate them, then publish them together."""
    version, load_date = new_version(), load_date or today(spark)
    paths = _stage_dimensions(spark, src, store, version, load_date)
    dims = {name: spark.read.parquet(path) for name, path in paths.items()}
    paths.update(_stage_facts(spark, src, dims, store, version, load_date))
    validate_tables({name: spark.read.parquet(path) for name, path in paths.items()})
    store.publish(paths, version)
    return _counts(spark, paths, WAREHOUSE_TABLES)


def dimension_refresh(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                      load_date=None) -> DataFrame:
    """Rebuild and publish only the seven dimensions."""
    version, load_date = new_version(), load_date or today(spark)
    paths = _stage_dimensions(spark, src, store, version, load_date)
    staged = {name: spark.read.parquet(path) for name, path in paths.items()}
    validate_tables(staged, only=DIMENSIONS)
    store.publish(paths, version)
    return _counts(spark, paths, DIMENSIONS)


class MissingDimensions(RuntimeError):
    """The published warehouse lacks dimension tables that the facts need."""


def fact_refresh(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                 load_date=None) -> DataFrame:
    """Rebuild the four facts against the published dimensions; refuse if any is missing."""
    published = store.current()
    missing = [d for d in DIMENSIONS if d not in published]
    if missing:
        raise MissingDimensions(f"cannot build facts, dimensions not published: {', '.join(missing)}")
    dims = {d: spark.read.parquet(published[d]) for d in DIMENSIONS}
    version, load_date = new_version(), load_date or today(spark)
    paths = _stage_facts(spark, src, dims, store, version, load_date)
    validate_tables({**dims, **{name: spark.read.parquet(path) for name, path in paths.items()}}, only=FACTS)
    store.publish(paths, version)
    return _counts(spark, paths, FACTS)


def append_status_rows(batch: DataFrame, log_path: str) -> DataFrame:
    """Append a batch of status rows to a stored log by column name; return the stored log.

    Existing rows are untouched and nothing is de-duplicated: appending the same
    batch twice stores every row twice.
    """
    columns = [f.name for f in SOURCE_SCHEMAS["estado_servicio"].fields]
    load_append(batch, log_path, columns)
    return batch.sparkSession.read.schema(SOURCE_SCHEMAS["estado_servicio"]).parquet(log_path)


def quarantine_copies(estado_servicio: DataFrame, store: TableStore) -> DataFrame:
    """Publish the log with each id once and, apart, the extra copies of repeated ids."""
    version = new_version()
    paths = {"estado_servicio_unico": store.stage(checks.unique_log_rows(estado_servicio),
                                                  "estado_servicio_unico", version),
             "estado_servicio_copias": store.stage(checks.extra_copies(estado_servicio),
                                                   "estado_servicio_copias", version)}
    store.publish(paths, version)
    return checks.duplicate_status_rows(estado_servicio)


def publish_clean_log(estado_servicio: DataFrame, servicio: DataFrame, estado: DataFrame,
                      store: TableStore) -> DataFrame:
    """Validate the log once and publish passing rows and rejected rows (with their reason)."""
    path = scratch_table_path(store.spark, "status-log-checked")
    checks.clean_status_log(estado_servicio, servicio, estado).write.parquet(path)
    clean = store.spark.read.parquet(path)
    version = new_version()
    passing = clean.where(F.col("motivo").isNull()).drop("motivo")
    paths = {"estado_servicio_limpio": store.stage(passing, "estado_servicio_limpio", version),
             "estado_servicio_cuarentena": store.stage(clean.where(F.col("motivo").isNotNull()),
                                                       "estado_servicio_cuarentena", version)}
    store.publish(paths, version)
    passed, rejected = (store.spark.read.parquet(path) for path in paths.values())
    return passed.withColumn("motivo", F.lit(None).cast("string")).unionByName(rejected)


# Incremental snapshot ----------------------------------------------------------------

SNAPSHOT_BUCKETS = 64


def _bucket(buckets: int = SNAPSHOT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("servicio_id"), F.lit(buckets)).cast("int")


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together for a write; large buckets go to several tasks."""
    return rows.hint("rebalance", F.col("bucket"))


def _write_buckets(body: DataFrame, path: str, touched: list[int], buckets: int) -> None:
    """Write a new version of the touched buckets, then make it current with one small commit."""
    version = new_version()
    (_by_bucket(body.withColumn("bucket", _bucket(buckets)))
     .write.partitionBy("bucket").parquet(f"{path}/version={version}"))
    rows = body.sparkSession.createDataFrame([(b, version) for b in touched], "bucket int, current string")
    rows.coalesce(1).write.parquet(f"{path}/_commits/commit={version}")


def write_bucketed_snapshot(body: DataFrame, path: str, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Store snapshot rows in hash buckets of the service id, so merges rewrite only touched buckets."""
    _write_buckets(body, path, list(range(buckets)), buckets)


def merge_snapshot(spark: SparkSession, increment: DataFrame, log_path: str, snapshot_path: str,
                   servicio: DataFrame, batch_id: int, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Upsert the services touched by newly written status rows into the stored snapshot.

    The increment is stored in the log under its batch id, so a replayed batch replaces itself.
    Every touched service is folded again from all of its log rows: late rows and copies give
    exactly what a full rebuild gives. Only the hash buckets that hold touched services are read,
    in the log and in the snapshot. They are written as new versions, which one commit makes
    current; a merge that stops before it leaves the old rows readable and can be run again.
    """
    columns = [f.name for f in SOURCE_SCHEMAS["estado_servicio"].fields]
    write_log_batch(increment.select(*columns), log_path, batch_id, buckets)
    added = _read_log(spark, log_path).where(F.col("batch") == batch_id)
    touched = added.select("servicio_id").distinct()
    hit = sorted(r["bucket"] for r in added.select("bucket").distinct().collect())  # at most ``buckets`` numbers
    if not hit:
        return
    log = _read_log(spark, log_path).where(F.col("bucket").isin(hit))
    refolded = snapshot.snapshot_body(
        servicio.join(touched.withColumnRenamed("servicio_id", "id"), "id", "left_semi"),
        log.select(*columns).join(touched, "servicio_id", "left_semi"))
    kept = _current_rows(spark, snapshot_path).where(F.col("bucket").isin(hit)).join(touched, "servicio_id", "left_anti")
    _write_buckets(kept.drop("bucket").unionByName(refolded), snapshot_path, hit, buckets)


def write_log_batch(rows: DataFrame, log_path: str, batch_id: int, buckets: int = SNAPSHOT_BUCKETS) -> None:
    """Store log rows under their batch id, in the buckets of their services."""
    rows = rows.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("bucket", F.coalesce(_bucket(buckets), F.lit(0)))
    (_by_bucket(rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(log_path))


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    stored = T.StructType([T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(T.StructType(SOURCE_SCHEMAS["estado_servicio"].fields + stored.fields)).parquet(log_path)


def _current_rows(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Rows of each bucket's current version; folders of earlier versions are not read."""
    commits = spark.read.schema("bucket int, current string").parquet(f"{snapshot_path}/_commits")
    current = commits.groupBy("bucket").agg(F.max("current").alias("version")).collect()  # one row per bucket
    folders = [f"{r['version']}/{r['bucket']}" for r in current]
    schema = T.StructType(snapshot.SNAPSHOT_BODY_SCHEMA.fields + [T.StructField("version", T.StringType()),
                                                                  T.StructField("bucket", T.IntegerType())])
    return (spark.read.schema(schema).parquet(snapshot_path)
            .where(F.concat_ws("/", "version", "bucket").isin(folders)).drop("version"))


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return _current_rows(spark, snapshot_path).select(*snapshot.SNAPSHOT_BODY)
