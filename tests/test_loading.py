"""Jobs that store and publish tables."""
from concurrent.futures import ThreadPoolExecutor

import pytest

from estrella.plans import checks, refresh, snapshot
from estrella.sources.schemas import SOURCE_SCHEMAS
from estrella.sources.sinks import TableStore
from fixture_data import sources


def test_publishers_at_once_keep_all_tables(spark, scratch_dir):
    def publish(n):
        for _ in range(4):
            TableStore(spark, scratch_dir).replace(spark.range(n), f"t{n}")

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(publish, [1, 2, 3]))
    store = TableStore(spark, scratch_dir)
    assert [store.read(f"t{n}").count() for n in (1, 2, 3)] == [1, 2, 3]


def test_stopped_merge_can_be_run_again(spark, scratch_dir, monkeypatch):
    src = sources(spark)
    log, path, stored = src["estado_servicio"], f"{scratch_dir}/snapshot", f"{scratch_dir}/log"
    first, second = log.where("id % 2 = 0"), log.where("id % 2 = 1")
    refresh.write_log_batch(first, stored, 0)
    refresh.write_bucketed_snapshot(snapshot.snapshot_body(src["servicio"], first), path)
    before = {tuple(r) for r in refresh.read_snapshot(spark, path).collect()}

    def stop(body, *_):
        body.write.parquet(f"{path}/version=stopped/bucket=0")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(refresh, "_write_buckets", stop)
        with pytest.raises(InterruptedError):
            refresh.merge_snapshot(spark, second, stored, path, src["servicio"], batch_id=1)
    assert {tuple(r) for r in refresh.read_snapshot(spark, path).collect()} == before
    want = {tuple(r) for r in snapshot.snapshot_body(src["servicio"], log).collect()}
    for _ in range(2):
        refresh.merge_snapshot(spark, second, stored, path, src["servicio"], batch_id=1)
        assert {tuple(r) for r in refresh.read_snapshot(spark, path).collect()} == want


def test_refresh_publishes_checked_tables_with_one_date(spark, scratch_dir, monkeypatch):
    src, store = sources(spark), TableStore(spark, scratch_dir)
    with pytest.raises(refresh.MissingDimensions):
        refresh.fact_refresh(spark, src, store)
    refresh.warehouse_refresh(spark, src, store, load_date="2024-05-06")
    for table in store.current():
        assert {str(r["saved"]) for r in store.read(table).select("saved").distinct().collect()} <= {"2024-05-06"}
    published = store.current()
    bad = spark.createDataFrame([("dim_cliente", "clave", 1)], "tabla string, regla string, violaciones long")
    monkeypatch.setattr(checks, "warehouse_constraint_check", lambda tables: bad)
    with pytest.raises(refresh.ConstraintViolation):
        refresh.dimension_refresh(spark, src, store)
    assert store.current() == published


def test_source_extract_copies_all_tables(spark, sf001, scratch_dir):
    rows = refresh.source_extract(spark, sf001, scratch_dir).collect()
    assert len(rows) == 10
    for r in rows:
        assert spark.read.parquet(f"{scratch_dir}/{r['tabla']}").count() == r["filas"]


def test_rows_of_a_runaway_service_are_written_by_several_tasks(spark, scratch_dir):
    names = spark.createDataFrame([], SOURCE_SCHEMAS["estado_servicio"]).columns
    log = (spark.range(200_000, numPartitions=8)
           .selectExpr("id", "42L servicio_id", "3 estado_id", "date'2024-01-01' fecha", "'08:00:00' hora",
                       "timestamp_ntz'2024-01-01 08:00:00' registrado").select(*names))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        refresh.write_log_batch(log, scratch_dir, 0)
    finally:
        spark.conf.set(size, before)
    stored = spark.read.parquet(scratch_dir)
    assert stored.count() == 200_000
    assert stored.select("bucket").distinct().count() == 1
    assert len(stored.inputFiles()) > 1


def test_clean_log_is_worked_out_once(spark, scratch_dir):
    src = sources(spark)
    parts = src["estado_servicio"], src["servicio"], src["estado"]
    store = TableStore(spark, scratch_dir)
    clean = refresh.publish_clean_log(*parts, store)
    want = checks.clean_status_log(*parts)
    assert clean.columns == want.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, want.collect()))
    assert store.read("estado_servicio_limpio").count() == clean.where("motivo is null").count()
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()
