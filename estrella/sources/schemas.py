"""Explicit schemas of the ten operational source tables of the courier service.

Every read goes through one of these, so a missing or retyped column fails the
job instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, B, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                     T.BooleanType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "departamento": _schema(("departamento_id", L), ("nombre", S)),
    "ciudad": _schema(("ciudad_id", L), ("nombre", S), ("departamento_id", L)),
    "tipo_cliente": _schema(("tipo_cliente_id", L), ("nombre", S)),
    "estado": _schema(("id", L), ("nombre", S), ("descripcion", S)),
    "cliente": _schema(("cliente_id", L), ("nombre", S), ("nit_cliente", S),
                       ("tipo_cliente_id", L), ("sector", S), ("email", S),
                       ("telefono", S), ("direccion", S), ("nombre_contacto", S),
                       ("ciudad_id", L)),
    "sede": _schema(("sede_id", L), ("nombre", S), ("direccion", S), ("ciudad_id", L)),
    "mensajero": _schema(("id", L), ("fecha_entrada", D), ("fecha_salida", D),
                         ("ciudad_operacion_id", L), ("activo", B)),
    "servicio": _schema(("id", L), ("cliente_id", L), ("mensajero_id", L), ("sede_id", L)),
    "estado_servicio": _schema(("id", L), ("servicio_id", L), ("estado_id", I),
                               ("fecha", D), ("hora", S), ("registrado", TS)),
    "novedad_servicio": _schema(("id", L), ("fecha_novedad", TS), ("mensajero_id", L),
                                ("tipo_novedad_id", L), ("descripcion", S),
                                ("servicio_id", L)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Column used to split a table into parallel ranges when it is read over JDBC.
RANGE_COLUMNS: dict[str, str] = {
    "cliente": "cliente_id", "sede": "sede_id", "mensajero": "id", "servicio": "id",
    "estado_servicio": "id", "novedad_servicio": "id",
}
