"""A warehouse that is updated with arrivals equals one that is built from everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estrella.plans import refresh, updates
from estrella.plans.model import CONTRACTS, DIMENSIONS, WAREHOUSE_TABLES
from estrella.sources.readers import read_sources
from estrella.sources.sinks import TableStore

NATURAL = {"dim_fecha": "fecha", "dim_hora": "hora", "dim_cliente": "cliente_id", "dim_mensajero": "mensajero_id",
           "dim_sede": "sede_id", "dim_novedad": "novedad_id", "dim_estado": "estado_id"}


def _content(store):
    """Rows of all tables without load dates, with keys replaced by what they lead to."""
    tables = {t: store.read(t) for t in WAREHOUSE_TABLES}
    out = {}
    for name, df in tables.items():
        for column, dim in CONTRACTS[name].references.items():
            keys = tables[dim].select(F.col(column).alias("_k"), F.col(NATURAL[dim]).alias("_v"))
            df = df.join(keys, df[column] == keys["_k"], "left").withColumn(column, F.col("_v")).drop("_k", "_v")
        assert tables[name].select(CONTRACTS[name].key).distinct().count() == tables[name].count()
        out[name] = sorted(map(repr, df.drop(CONTRACTS[name].key, "saved").collect()))
    return out


@pytest.fixture(scope="module")
def arrived(spark, sf001):
    """Complete sources, and the rows of them that arrive last: log rows, customers, a city, branches, couriers, services."""
    src = read_sources(spark, sf001)
    cut = F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")
    late = {"estado_servicio": F.col("registrado") >= cut, "novedad_servicio": F.col("fecha_novedad") >= cut,
            "cliente": F.col("cliente_id") % 3 == 0, "sede": F.col("sede_id") % 4 == 0, "ciudad": F.col("ciudad_id") % 5 == 0,
            "mensajero": F.col("id") % 2 == 0, "servicio": F.col("id") % 7 == 0}
    return src, late


def test_update_equals_a_full_build(spark, scratch_dir, arrived):
    src, late = arrived
    whole, store = TableStore(spark, f"{scratch_dir}/whole"), TableStore(spark, f"{scratch_dir}/updated")
    refresh.warehouse_refresh(spark, src, whole)
    refresh.warehouse_refresh(spark, {t: df.where(~late[t]) if t in late else df for t, df in src.items()}, store)
    before = {t: store.read(t) for t in WAREHOUSE_TABLES}
    sizes = {t: df.count() for t, df in before.items()}
    arrivals = {t: src[t].where(rule) for t, rule in late.items()}

    report = {r["tabla"]: r for r in updates.warehouse_update(spark, src, arrivals, store).collect()}
    assert _content(store) == _content(whole)
    for table, row in report.items():
        assert row["filas"] == sizes[table] + row["nuevas"] - row["eliminadas"] == store.read(table).count()
    assert report["dim_cliente"]["nuevas"] and report["dim_cliente"]["cambiadas"]
    assert report["hecho_entrega_acumulado"]["nuevas"] and report["hecho_entrega_acumulado"]["cambiadas"]
    assert report["dim_fecha"]["nuevas"] == report["dim_fecha"]["cambiadas"] == 0
    for dim in DIMENSIONS:  # stored rows keep their keys
        keys = [CONTRACTS[dim].key, NATURAL[dim]]
        assert before[dim].select(keys).exceptAll(store.read(dim).select(keys)).count() == 0

    paths = store.current()
    again = updates.warehouse_update(spark, src, arrivals, store)
    assert again.where("nuevas + eliminadas + cambiadas > 0").count() == 0
    assert store.current() == paths


def test_a_stopped_update_leaves_the_earlier_tables(spark, scratch_dir, arrived, monkeypatch):
    src, _ = arrived
    store = TableStore(spark, f"{scratch_dir}/stopped")
    first = F.col("cliente_id") % 3 != 0
    refresh.warehouse_refresh(spark, {**src, "cliente": src["cliente"].where(first)}, store)
    paths, late = store.current(), {"cliente": src["cliente"].where(~first)}
    with monkeypatch.context() as stop:
        stop.setattr(store, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            updates.warehouse_update(spark, src, late, store)
    assert store.current() == paths
    updates.warehouse_update(spark, src, late, store)
    assert store.read("dim_cliente").count() == src["cliente"].count()


def test_an_update_needs_published_tables(spark, scratch_dir, arrived):
    with pytest.raises(refresh.MissingDimensions):
        updates.warehouse_update(spark, arrived[0], {}, TableStore(spark, f"{scratch_dir}/empty"))
