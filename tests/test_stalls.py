"""Alerts for stalled services, with the log arriving in several files and a stop in between."""

import datetime as dt
import os

from compare import assert_same_rows
from estrella.plans import jobs
from estrella.plans.reference_sql import STALLED_SERVICES_SQL
from estrella.sources.schemas import SOURCE_SCHEMAS
from estrella.streaming import stalls

START = dt.datetime(2024, 3, 1)


def _row(number, service, status, hours):
    written = START + dt.timedelta(hours=hours)
    return (number, service, status, written.date(), "08:00:00", written)


# Made-up log: service 9 is unknown, and its rows only show how late it is.
FILES = [
    [_row(1, 1, 1, 0), _row(2, 2, 1, 0), _row(3, 3, 1, 0), _row(4, 3, 2, 0), _row(5, 1, 2, 24)],
    [_row(6, 9, 1, 25), _row(2, 2, 1, 0)],                       # 2 and 3 stall; a copy of row 2 comes late
    [_row(7, 2, 6, 30), _row(8, 1, 6, 40), _row(9, 9, 1, 60)],   # 2 goes on and closes
    [_row(10, 2, 3, 70), _row(11, 9, 1, 100), _row(4, 3, 2, 0)],  # rows after closing raise nothing
]


def test_alerts_come_in_time_and_once(spark, scratch_dir):
    live, out = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "out")
    servicio = spark.createDataFrame([(i, 1, 1, 1) for i in (1, 2, 3)], SOURCE_SCHEMAS["servicio"])
    seen = []
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SOURCE_SCHEMAS["estado_servicio"]).coalesce(1).write.parquet(
            os.path.join(live, f"estado_servicio_{i}.parquet"))
        stalls.watch_services(spark, live, servicio, out)
        seen.append(sorted(tuple(r) for r in stalls.alerts_table(spark, out).collect()))
    alerts = [(2, START, 1), (3, START, 2)]
    assert seen == [[], alerts, alerts, alerts]


def test_alerts_of_a_whole_log(spark, sf001):
    assert assert_same_rows(jobs.stalled_service_stream(spark, sf001), STALLED_SERVICES_SQL, sf001) > 0
