"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.sources.schemas import SOURCE_SCHEMAS

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def read_log_stream(spark: SparkSession, folder: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one source table in file order.

    ``<table>*.parquet`` in ``folder`` may be one file, a folder of part files, or several of either.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch=<id>``; a replay of the batch replaces it."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``path`` (empty, with the schema, before the first one)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(path)


def run_to_end(writer) -> None:
    """Start a stream that processes everything available, then wait for it to finish.

    Its state, if it keeps any, lies in RocksDB: on the executors' disks, with a bounded share of
    their memory, and saved in the checkpoint folder, from which a lost executor's part is restored.
    """
    spark = SparkSession.active()
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if query.exception() is not None:
        raise query.exception()
