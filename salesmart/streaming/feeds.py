"""Reading raw tables as streams and running streams to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmart.sources.schemas import SOURCE_SCHEMAS

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def feed_glob(source_dir: str, name: str) -> str:
    """A path pattern matching ``<source_dir>/<name>.parquet``, file or folder.

    File streams watch folders or patterns, not single files.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, path: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``path`` (a folder or pattern of Parquet files) as a stream of ``table`` rows."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    De-duplication without a watermark keeps every key it has seen, which
    outgrows executor memory on large feeds; RocksDB keeps it on local disk and
    checkpoints it with the stream.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
