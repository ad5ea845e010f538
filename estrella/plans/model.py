"""Names, codes and table contracts of the courier warehouse."""

from __future__ import annotations

import datetime as _dt

# Status codes of the service lifecycle. Code 3 (an incident) may repeat.
STARTED, ASSIGNED, INCIDENT, PICKED_UP, DELIVERED, CLOSED = 1, 2, 3, 4, 5, 6
LIFECYCLE_CODES = (1, 2, 3, 4, 5, 6)

# Milestones kept as first occurrences, in lifecycle order.
MILESTONES = {"iniciado": STARTED, "asignado": ASSIGNED, "recogido": PICKED_UP,
              "entregado": DELIVERED, "cerrado": CLOSED}
# Milestone columns of the snapshot in published order (incident span included).
SNAPSHOT_MILESTONES = ["iniciado", "asignado", "novedad", "ultima_novedad", "recogido",
                       "entregado", "cerrado"]
# Phases whose durations the snapshot publishes.
PHASES = ["asignacion", "total_novedades", "recogida", "entrega", "cierre"]
# Phases the reports compare, with their display names.
REPORT_PHASES = [("asignacion", "Asignación"), ("recogida", "Recogida"),
                 ("entrega", "Entrega"), ("cierre", "Cierre")]

# The calendar dimension covers these days, both inclusive.
CALENDAR_START = _dt.date(2023, 1, 1)
CALENDAR_END = _dt.date(2024, 12, 31)

DIMENSIONS = ["dim_fecha", "dim_hora", "dim_cliente", "dim_mensajero", "dim_sede",
              "dim_novedad", "dim_estado"]
FACTS = ["hecho_entrega_acumulado", "hecho_entrega_servicio_hora",
         "hecho_entrega_servicio_diaria", "hecho_novedades_servicio"]
WAREHOUSE_TABLES = DIMENSIONS + FACTS


class TableContract:
    """Key, NOT NULL columns, text lengths and references of one warehouse table."""

    def __init__(self, key: str, not_null: list[str], lengths: dict[str, int] | None = None,
                 references: dict[str, str] | None = None):
        self.key = key
        self.not_null = not_null
        self.lengths = lengths or {}
        self.references = references or {}  # column -> referenced dimension table


# The warehouse DDL: primary keys, NOT NULL columns, VARCHAR(n) limits and foreign keys.
CONTRACTS: dict[str, TableContract] = {
    "dim_fecha": TableContract("key_dim_fecha", ["key_dim_fecha", "fecha", "anio", "mes", "dia",
                                                 "dia_semana", "saved"]),
    "dim_hora": TableContract("key_dim_hora", ["key_dim_hora", "hora", "periodo_dia", "saved"],
                              {"periodo_dia": 50}),
    "dim_cliente": TableContract("key_dim_cliente", ["key_dim_cliente", "cliente_id", "saved"],
                                 {"nombre": 255, "nit_cliente": 50, "tipo_cliente": 100,
                                  "sector": 100, "email": 255, "telefono": 50,
                                  "nombre_contacto": 255, "ciudad": 100}),
    "dim_mensajero": TableContract("key_dim_mensajero", ["key_dim_mensajero", "saved"],
                                   {"ciudad_operacion": 100}),
    "dim_sede": TableContract("key_dim_sede", ["key_dim_sede", "saved"],
                              {"nombre_sede": 255, "ciudad_sede": 100, "departamento_sede": 100}),
    "dim_novedad": TableContract("key_dim_novedad", ["key_dim_novedad", "novedad_id", "saved"]),
    "dim_estado": TableContract("key_dim_estado", ["key_dim_estado", "estado_id", "saved"],
                                {"nombre_estado": 100}),
    "hecho_entrega_acumulado": TableContract(
        "key_hecho_entrega_acumulado", ["key_hecho_entrega_acumulado", "servicio_id", "saved"],
        {f"tiempo_{p}": 50 for p in PHASES},
        {"key_dim_fecha": "dim_fecha", "key_dim_cliente": "dim_cliente",
         "key_dim_mensajero": "dim_mensajero", "key_dim_hora": "dim_hora"}),
    "hecho_entrega_servicio_hora": TableContract(
        "key_hecho_entrega_servicio_hora",
        ["key_hecho_entrega_servicio_hora", "servicio_id", "cantidad_servicios", "saved"], {},
        {"key_dim_fecha": "dim_fecha", "key_dim_cliente": "dim_cliente", "key_dim_sede": "dim_sede",
         "key_dim_mensajero": "dim_mensajero", "key_dim_hora": "dim_hora"}),
    "hecho_entrega_servicio_diaria": TableContract(
        "key_hecho_entrega_servicio_diaria",
        ["key_hecho_entrega_servicio_diaria", "servicio_id", "cantidad_servicios_dia", "saved"], {},
        {"key_dim_fecha": "dim_fecha", "key_dim_cliente": "dim_cliente", "key_dim_sede": "dim_sede",
         "key_dim_mensajero": "dim_mensajero"}),
    "hecho_novedades_servicio": TableContract(
        "key_hecho_novedades_servicio", ["key_hecho_novedades_servicio", "saved"], {},
        {"key_dim_fecha": "dim_fecha", "key_dim_cliente": "dim_cliente",
         "key_dim_novedad": "dim_novedad"}),
}
