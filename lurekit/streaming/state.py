"""Starting streams whose state may outgrow memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state(df: DataFrame, path: str, checkpoint: str, available_now: bool, partitions: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet files, its state kept on the executors' disks and in the checkpoint.

    The session's own choice of state store is put back once the stream has started.
    """
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        return writer.start(path)
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)
