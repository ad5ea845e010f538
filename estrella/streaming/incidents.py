"""Running incident counts per normalised description, over the incident log as a stream.

Each micro-batch contributes its rows per (description, service) pair to a
changelog folder of its own; the counts table sums those partial counts and
counts the distinct services. No streaming state is kept, so a restart only
replays the unfinished batch, whose folder is then replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.functions.text import normalize_description
from estrella.streaming.common import read_batches, read_log_stream, run_to_end, write_batch

PARTS_SCHEMA = T.StructType([T.StructField("novedad", T.StringType()),
                             T.StructField("servicio_id", T.LongType()),
                             T.StructField("n", T.LongType())])


def count_incident_descriptions(spark: SparkSession, source_folder: str, out_root: str,
                                max_files_per_trigger: int | None = None) -> None:
    stream = read_log_stream(spark, source_folder, "novedad_servicio", max_files_per_trigger)
    normalized = stream.select(normalize_description(F.col("descripcion")).alias("novedad"), "servicio_id")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parts = (batch.where(F.col("novedad").isNotNull() & (F.col("novedad") != ""))
                 .groupBy("novedad", "servicio_id").agg(F.count(F.lit(1)).alias("n")))
        write_batch(parts, f"{out_root}/parciales", batch_id)

    run_to_end(normalized.writeStream.foreachBatch(each_batch)
               .option("checkpointLocation", f"{out_root}/_progress"))


def counts_table(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, f"{out_root}/parciales", PARTS_SCHEMA)
    return (parts.groupBy("novedad").agg(F.sum("n").cast("long").alias("cantidad"),
                                         F.count_distinct("servicio_id").alias("servicios"))
            .orderBy(F.desc("cantidad"), "novedad"))
