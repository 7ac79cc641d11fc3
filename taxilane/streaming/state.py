"""Start streams whose operators keep state between batches.

Every batch opens, updates and commits the state store of every partition, whether rows arrived for it or not, and a file sink
adds a file for each. The number of partitions is fixed when a stream first starts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"
#: State in RocksDB, on the executors' disks, may outgrow their memory; a batch then saves only what it changed.
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stateful(spark: SparkSession, writer: DataStreamWriter, path: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with its state in ``partitions``, by default as many as tasks run at once or the session's fewer shuffle partitions.

    A stream that goes on from a checkpoint keeps the partitions and the kind of store that it began with.
    """
    few = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {PARTITIONS: str(partitions or few), **STORE}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:  # a stream copies the session's settings when it starts
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
