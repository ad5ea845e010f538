"""A courier warehouse built lazily from source tables.

:class:`CourierWarehouse` builds each dimension and fact once, on first use,
from the same sources and load date, so reports that share a fact share its
plan (and the checkpoint behind its keys).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from estrella.operators.conform import today
from estrella.plans import dimensions, facts, snapshot
from estrella.sources.readers import read_sources
from estrella.sources.schemas import SOURCE_TABLES


class CourierWarehouse:
    def __init__(self, spark: SparkSession, sources: dict[str, DataFrame], load_date=None,
                 numbered: bool = True):
        self.spark = spark
        self.src = sources
        # One date for all tables, also when a run goes on past midnight.
        self.load_date = load_date or today(spark)
        self.numbered = numbered  # reports read facts that are never stored and need no keys of their own

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, load_date=None,
                    tables=SOURCE_TABLES, numbered: bool = True) -> "CourierWarehouse":
        return cls(spark, read_sources(spark, source_dir, tables), load_date, numbered)

    @cached_property
    def dim_fecha(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.load_date)

    @cached_property
    def dim_hora(self) -> DataFrame:
        return dimensions.dim_hour(self.spark, self.load_date)

    @cached_property
    def dim_cliente(self) -> DataFrame:
        return dimensions.dim_customer(self.src["cliente"], self.src["tipo_cliente"],
                                       self.src["ciudad"], self.load_date)

    @cached_property
    def dim_mensajero(self) -> DataFrame:
        return dimensions.dim_courier(self.src["mensajero"], self.src["ciudad"], self.load_date)

    @cached_property
    def dim_sede(self) -> DataFrame:
        return dimensions.dim_branch(self.src["sede"], self.src["ciudad"], self.src["departamento"],
                                     self.load_date)

    @cached_property
    def dim_novedad(self) -> DataFrame:
        return dimensions.dim_incident(self.src["novedad_servicio"], self.load_date)

    @cached_property
    def dim_estado(self) -> DataFrame:
        return dimensions.dim_status(self.src["estado"], self.load_date)

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_fecha": self.dim_fecha, "dim_hora": self.dim_hora,
                "dim_cliente": self.dim_cliente, "dim_mensajero": self.dim_mensajero,
                "dim_sede": self.dim_sede, "dim_novedad": self.dim_novedad,
                "dim_estado": self.dim_estado}

    @cached_property
    def snapshot(self) -> DataFrame:
        return snapshot.fact_snapshot(self.src["servicio"], self.src["estado_servicio"],
                                      self.dim_fecha, self.dim_cliente, self.dim_mensajero,
                                      self.dim_hora, self.load_date, numbered=self.numbered)

    def hourly(self, rule: str = "customer") -> DataFrame:
        return self._fact("hourly", rule)

    def daily(self, rule: str = "customer") -> DataFrame:
        return self._fact("daily", rule)

    def incident(self, rule: str = "customer") -> DataFrame:
        return self._fact("incident", rule)

    @cached_property
    def _facts(self) -> dict[tuple[str, str], DataFrame]:
        return {}

    def _fact(self, kind: str, rule: str) -> DataFrame:
        key = (kind, rule)
        if key not in self._facts:
            if kind == "hourly":
                built = facts.fact_hourly(self.snapshot, self.dim_cliente, self.dim_sede,
                                          self.load_date, rule, self.src["servicio"], self.numbered)
            elif kind == "daily":
                built = facts.fact_daily(self.snapshot, self.dim_fecha, self.dim_cliente,
                                         self.dim_sede, self.load_date, rule, self.src["servicio"], self.numbered)
            else:
                built = facts.fact_incident(self.src["novedad_servicio"], self.src["servicio"],
                                            self.dim_fecha, self.dim_cliente, self.dim_novedad,
                                            self.load_date, rule, self.numbered)
            self._facts[key] = built
        return self._facts[key]

    def tables(self) -> dict[str, DataFrame]:
        """All eleven warehouse tables, built with the customer and incident rules."""
        return {**self.dimensions(), "hecho_entrega_acumulado": self.snapshot,
                "hecho_entrega_servicio_hora": self.hourly(),
                "hecho_entrega_servicio_diaria": self.daily(),
                "hecho_novedades_servicio": self.incident()}
