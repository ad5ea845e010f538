"""A hand-made courier data set: ten services, one per edge case.

Everything here is made up for the tests. Expected values are worked out by hand
from the definitions of the warehouse tables and reports.
"""

from __future__ import annotations

import datetime as dt

from estrella.sources.schemas import SOURCE_SCHEMAS

D = dt.date
JAN15, FEB = D(2024, 1, 15), D(2024, 2, 1)

# (service, customer, courier, branch, [(code, date, time), ...])
SERVICES = [
    (101, 1, 10, 1, [(1, JAN15, "08:00:00.9"), (2, JAN15, "08:10:00.1"), (4, JAN15, "08:30:00"),
                     (5, JAN15, "09:00:00"), (6, JAN15, "09:05:00")]),
    (102, 1, 10, 1, [(1, JAN15, "12:00:00"), (2, JAN15, "12:05:00"), (2, JAN15, "12:20:00"),
                     (3, JAN15, "12:30:00"), (3, JAN15, "12:50:00"), (4, JAN15, "13:00:00"),
                     (5, JAN15, "13:40:00"), (6, JAN15, "13:40:00")]),
    (103, 2, 11, 2, [(1, D(2024, 2, 3), "23:50:00"), (2, D(2024, 2, 8), "03:51:01")]),
    (104, 2, None, 2, [(1, D(2024, 2, 4), "05:59:59")]),
    (105, 1, 11, 1, [(1, D(2024, 2, 5), "18:00:00"), (2, D(2024, 2, 5), "17:45:00")]),
    (106, 1, 10, 1, [(2, D(2024, 2, 6), "10:00:00"), (6, D(2024, 2, 6), "11:00:00")]),
    (107, 1, 10, 1, [(1, D(2025, 1, 1), "06:00:00")]),
    (108, 3, 10, 3, [(1, D(2024, 2, 7), "09:00:00"), (2, D(2024, 2, 7), "09:30:00")]),
    (109, 1, 10, 1, []),
    (110, 1, 10, 1, [(7, D(2024, 2, 9), "10:00:00")]),
]


def source_rows() -> dict[str, list[tuple]]:
    log = []
    for sid, _, _, _, events in SERVICES:
        for code, day, clock in events:
            ts = dt.datetime.combine(day, dt.time.fromisoformat(clock[:8]))
            log.append((len(log) + 1, sid, code, day, clock, ts))
    incident_ts = dt.datetime(2024, 1, 15, 12, 30)
    return {
        "departamento": [(1, "Centro")],
        "ciudad": [(1, "Capital", 1)],
        "tipo_cliente": [(1, "Corporativo")],
        "estado": [(1, "Iniciado", "a"), (2, "Asignado", "b"), (3, "Con novedad", "c"),
                   (4, "Recogido", "d"), (5, "Entregado", "e"), (6, "Cerrado", "f")],
        "cliente": [(1, "Uno", "900-1", 1, "Banca", "a@x.test", "1", "Calle 1", "Ana", 1),
                    (2, "Dos", "900-2", None, "Salud", "b@x.test", "2", "Calle 2", "Beto", 99),
                    (3, "Tres", "900-3", 1, "Banca", "c@x.test", "3", "Calle 3", "Caro", 1)],
        "sede": [(1, "Sede Uno", "Cra 1", 1), (2, "Sede Dos", "Cra 2", 1), (3, "Sede Tres", "Cra 3", 99)],
        "mensajero": [(10, D(2023, 1, 1), None, 1, True), (11, None, None, None, None)],
        "servicio": [(sid, cid, mid, bid) for sid, cid, mid, bid, _ in SERVICES],
        "estado_servicio": log,
        "novedad_servicio": [(1, incident_ts, 10, 1, "Lluvia", 102),
                             (2, incident_ts, 10, 2, "Trancón", 102),
                             (50, incident_ts, 11, 1, "Lluvia", 105)],
    }


def sources(spark) -> dict:
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
            for name, rows in source_rows().items()}
