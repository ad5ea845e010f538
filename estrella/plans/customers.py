"""Customer master data: one master record for each real customer.

The operational system holds some customers several times, under different ids. Records that share
a tax id or an e-mail address, directly or through other records, belong to one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrella.functions.text import digits_only
from estrella.operators.components import linked_groups

# Customer columns that the master record takes over.
_TAKEN = ["nombre", "nit_cliente", "tipo_cliente_id", "sector", "email", "telefono", "direccion", "nombre_contacto", "ciudad_id"]


def email_key(email: Column) -> Column:
    """An e-mail address in lower case without surrounding white space; NULL when nothing remains."""
    return F.nullif(F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def master_ids(cliente: DataFrame) -> DataFrame:
    """``maestro_id`` of every ``cliente_id``: the smallest id of all records of the customer."""
    # The kind of a value is part of it, so that a tax id never meets an address.
    value = lambda kind, key: F.when(key.isNotNull(), F.concat(F.lit(kind), key))
    values = cliente.select("cliente_id", F.explode(F.array(
        value("nit:", digits_only(F.col("nit_cliente"))), value("email:", email_key(F.col("email"))))).alias("valor"))
    groups = linked_groups(values, "cliente_id", "valor")
    return (cliente.select("cliente_id").join(groups, "cliente_id", "left")
            .select("cliente_id", F.coalesce("lider", "cliente_id").alias("maestro_id")))


def customer_master(cliente: DataFrame, servicio: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each customer, with the number of records and of services under any of its ids.

    Each column holds the value of the record with the smallest id that has one; white space alone
    is no value. ``ids`` is the result of :func:`master_ids`.
    """
    types = dict(cliente.dtypes)
    filled = lambda c: F.col(c).rlike(r"(?U)\S") if types[c] == "string" else F.col(c).isNotNull()
    services = servicio.groupBy("cliente_id").agg(F.count("*").alias("n_servicios"))
    return (cliente.join(ids, "cliente_id").join(services, "cliente_id", "left").groupBy("maestro_id").agg(
        F.count("*").alias("registros"),
        *[F.min_by(c, F.when(filled(c), F.col("cliente_id"))).alias(c) for c in _TAKEN],
        F.coalesce(F.sum("n_servicios"), F.lit(0)).alias("servicios")))
