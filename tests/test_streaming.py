"""Streams over logs that arrive in several files, with a restart between arrivals.

The status rows are the hand fixture's (made up for the tests), plus an exact
copy of one row arriving in a later file and a row written days late.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from estrella.plans import insights, snapshot
from estrella.plans.checks import clean_status_log
from estrella.sources.schemas import SOURCE_SCHEMAS
from estrella.streaming import hourly, incidents, ingest
from estrella.streaming import snapshot as stream_snapshot
from fixture_data import source_rows, sources


def _log_files(spark, folder):
    rows = source_rows()["estado_servicio"]
    late = (999, 101, 3, dt.date(2024, 1, 15), "08:40:00", dt.datetime(2024, 1, 20, 9, 0))
    copy = rows[3]  # an exact copy of row id 4, written again later
    parts = [rows[:12], rows[12:] + [late], [copy]]
    schema = SOURCE_SCHEMAS["estado_servicio"]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"tmp{i}"))
        (src,) = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"estado_servicio_{i}.parquet"))
    return rows + [late, copy], parts


def _arrive(folder, scratch, upto):
    """Expose the first ``upto`` files in the stream's source folder."""
    os.makedirs(scratch, exist_ok=True)
    for i in range(upto):
        name = f"estado_servicio_{i}.parquet"
        target = os.path.join(scratch, name)
        if not os.path.exists(target):
            os.link(os.path.join(folder, name), target)


@pytest.fixture()
def log_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    all_rows, _ = _log_files(spark, folder)
    return folder, all_rows


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_ingest_resumes_without_loss_or_repeats(spark, scratch_dir, log_folder):
    folder, all_rows = log_folder
    src = sources(spark)
    out, live = os.path.join(scratch_dir, "ingest"), os.path.join(scratch_dir, "live")
    _arrive(folder, live, 1)
    ingest.ingest_status_log(spark, live, src["servicio"], src["estado"], out, max_files_per_trigger=1)
    _arrive(folder, live, 3)
    ingest.ingest_status_log(spark, live, src["servicio"], src["estado"], out, max_files_per_trigger=1)
    whole = spark.createDataFrame(all_rows, SOURCE_SCHEMAS["estado_servicio"])
    expected = clean_status_log(whole, src["servicio"], src["estado"])
    assert _as_set(ingest.clean_table(spark, out)) == _as_set(
        expected.where(F.col("motivo").isNull()).drop("motivo"))
    assert ingest.clean_table(spark, out).groupBy("id").count().where("count > 1").count() == 0


def test_snapshot_stream_equals_batch_build(spark, scratch_dir, log_folder):
    folder, all_rows = log_folder
    src = sources(spark)
    out, live = os.path.join(scratch_dir, "snap"), os.path.join(scratch_dir, "live")
    stream_snapshot.start_empty(spark, out)
    _arrive(folder, live, 2)
    stream_snapshot.maintain_snapshot(spark, live, src["servicio"], out, max_files_per_trigger=1)
    _arrive(folder, live, 3)
    stream_snapshot.maintain_snapshot(spark, live, src["servicio"], out, max_files_per_trigger=1)
    whole = spark.createDataFrame(all_rows, SOURCE_SCHEMAS["estado_servicio"])
    expected = snapshot.snapshot_body(src["servicio"], whole)
    got = stream_snapshot.snapshot_table(spark, out)
    assert _as_set(got) == _as_set(expected)
    # the late incident row revised service 101; the copy of row 4 counted once
    row = got.where("servicio_id = 101").first()
    assert row["cantidad_novedades"] == 1 and row["hora_novedad"] == "08:40:00"


def test_hourly_stream_drops_late_rows_and_copies(spark, scratch_dir, log_folder):
    folder, all_rows = log_folder
    out, live = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "live")
    _arrive(folder, live, 1)
    hourly.count_status_hours(spark, live, out, max_files_per_trigger=1)
    _arrive(folder, live, 3)
    hourly.count_status_hours(spark, live, out, max_files_per_trigger=1)
    got = {(r["ventana_inicio"], r["estado_id"]): r["filas"] for r in hourly.hourly_table(spark, out).collect()}
    expected = {}
    seen = set()
    for rid, _, code, day, clock, written in all_rows:
        if rid in seen:
            continue
        seen.add(rid)
        start = dt.datetime.combine(day, dt.time(int(clock[:2])))
        if written <= start + dt.timedelta(hours=49):
            expected[(start, code)] = expected.get((start, code), 0) + 1
    assert got == expected
    assert (dt.datetime(2024, 1, 15, 8), 3) not in got  # the late row is left out


def test_incident_stream_counts(spark, scratch_dir):
    # Made-up incident descriptions in two files: case, blanks and accents vary.
    schema = SOURCE_SCHEMAS["novedad_servicio"]
    ts = dt.datetime(2024, 1, 1, 10)
    first = [(1, ts, 1, 1, "Lluvia fuerte", 10), (2, ts, 1, 1, "LLUVIA  fuerte ", 11)]
    second = [(3, ts, 1, 1, "lluvia fuerte", 10), (4, ts, 1, 1, None, 12), (5, ts, 1, 1, "  ", 13),
              (6, ts, 1, 2, "Dirección incorrecta", None)]
    live = os.path.join(scratch_dir, "live")
    out = os.path.join(scratch_dir, "incidents")
    for i, rows in enumerate([first, second]):
        tmp = os.path.join(scratch_dir, f"tmp{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        (f,) = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        os.makedirs(live, exist_ok=True)
        os.rename(os.path.join(tmp, f), os.path.join(live, f"novedad_servicio_{i}.parquet"))
        incidents.count_incident_descriptions(spark, live, out)
    got = {r["novedad"]: (r["cantidad"], r["servicios"]) for r in incidents.counts_table(spark, out).collect()}
    assert got == {"lluvia fuerte": (3, 2), "dirección incorrecta": (1, 0)}
    batch = insights.incident_frequency_normalized(spark.createDataFrame(first + second, schema))
    assert {r["novedad"]: (r["cantidad"], r["servicios"]) for r in batch.collect()} == got


def _as_table_folder(spark, folder, rows, parts):
    """The log as one table of part files, each spanning the whole period."""
    (spark.createDataFrame(rows, SOURCE_SCHEMAS["estado_servicio"]).repartition(parts, "servicio_id")
     .write.parquet(os.path.join(folder, "estado_servicio.parquet")))
    return folder


def test_streams_read_tables_of_part_files_in_any_order(spark, scratch_dir, log_folder):
    _, rows = log_folder
    src = sources(spark)
    live = _as_table_folder(spark, os.path.join(scratch_dir, "table"), rows, 3)
    whole = spark.createDataFrame(rows, SOURCE_SCHEMAS["estado_servicio"])
    out = os.path.join(scratch_dir, "out")
    ingest.ingest_status_log(spark, live, src["servicio"], src["estado"], out + "1", max_files_per_trigger=1)
    clean = clean_status_log(whole, src["servicio"], src["estado"]).where(F.col("motivo").isNull()).drop("motivo")
    assert _as_set(ingest.clean_table(spark, out + "1")) == _as_set(clean)
    stream_snapshot.start_empty(spark, out + "2")
    stream_snapshot.maintain_snapshot(spark, live, src["servicio"], out + "2", max_files_per_trigger=1)
    assert _as_set(stream_snapshot.snapshot_table(spark, out + "2")) == _as_set(snapshot.snapshot_body(src["servicio"], whole))
    hourly.count_status_hours(spark, live, out + "3", max_files_per_trigger=1)
    hourly.count_status_hours(spark, _as_table_folder(spark, os.path.join(scratch_dir, "one"), rows, 1), out + "4")
    assert _as_set(hourly.hourly_table(spark, out + "3")) == _as_set(hourly.hourly_table(spark, out + "4"))
    closed = _as_set(hourly.hourly_table(spark, out + "3", closed_only=True))
    assert closed <= _as_set(hourly.hourly_table(spark, out + "3"))
