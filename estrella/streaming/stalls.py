"""Alerts for open services that get no further status for too long, from the log as a stream.

The rows of a service form sessions: a session ends once the log has moved on by more than
the limit without another row of the service. Spark closes it then, whether or not the
service ever gets a next row, so the alert is raised in time. Time is the time of writing
(``registrado``), and the latest row of the whole log, of known services or not, says how
late it is. A copy of a row falls into the session of the row that it repeats, or is dropped
as late when that session is over, so copies change nothing. The state holds one entry for
each service with a session under way.

The log arrives in the order of writing, file by file. Limits are kept to the millisecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.plans.model import CLOSED
from estrella.streaming.common import read_batches, read_log_stream, run_to_end, write_batch

# Sessions are merged before the shuffle, so a service with very many rows is no hot key.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
SESSION_SCHEMA = T.StructType([T.StructField("servicio_id", T.LongType()), T.StructField("desde", T.TimestampNTZType()),
                               T.StructField("estado_id", T.IntegerType()), T.StructField("cerrado", T.BooleanType())])


def watch_services(spark: SparkSession, source_folder: str, servicio: DataFrame, out_root: str,
                   limit_hours: int = 24, max_files_per_trigger: int | None = None) -> None:
    """Follow the log until what is available is consumed; resumable from ``out_root``."""
    # Reading the local time as UTC keeps clock changes of the session's time zone out of the limits.
    written = F.concat(F.col("registrado").cast("string"), F.lit("Z")).cast("timestamp")
    log = (read_log_stream(spark, source_folder, "estado_servicio", max_files_per_trigger)
           .select("servicio_id", "estado_id", "registrado", written.alias("_written"))
           .withWatermark("_written", "1 millisecond"))
    last = F.max(F.struct("registrado", "estado_id"))
    sessions = (log.join(servicio.select(F.col("id").alias("servicio_id")), "servicio_id")
                .groupBy("servicio_id", F.session_window("_written", f"{limit_hours} hours"))
                .agg(last.alias("_last"), F.bool_or(F.col("estado_id") == CLOSED).alias("cerrado"))
                .select("servicio_id", F.col("_last.registrado").alias("desde"), "_last.estado_id", "cerrado"))
    path = f"{out_root}/sesiones"
    write_batch(spark.createDataFrame([], SESSION_SCHEMA), path, -1)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    before = spark.conf.get(MERGE_EARLY)
    spark.conf.set(MERGE_EARLY, "true")
    try:
        run_to_end(sessions.writeStream.outputMode("append").foreachBatch(each_batch)
                   .option("checkpointLocation", f"{out_root}/_progress"))
    finally:
        spark.conf.set(MERGE_EARLY, before)


def alerts_table(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per stall: the service, its last row before the stall, and that row's status.

    Sessions after the one that closed the service raise no alert.
    """
    sessions = read_batches(spark, f"{out_root}/sesiones", SESSION_SCHEMA)
    closed = sessions.where("cerrado").groupBy("servicio_id").agg(F.min("desde").alias("_closed"))
    return (sessions.where(~F.col("cerrado")).join(closed, "servicio_id", "left")
            .where(F.col("_closed").isNull() | (F.col("desde") < F.col("_closed")))
            .select("servicio_id", "desde", "estado_id"))
