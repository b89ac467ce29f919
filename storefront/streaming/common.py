"""Stream sources, state folders and runners shared by the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storefront import schemas
from storefront.session import ensure_checkpoint_dir


def table_glob(source: str, name: str) -> str:
    """A glob that matches exactly ``<source>/<name>.parquet`` (file sources need a folder or a glob)."""
    return os.path.join(source, f"{name[:-1]}[{name[-1]}].parquet")


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files at ``path`` (a folder or glob) with the table's schema."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_state_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job, inside the session's shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/storefront-streams/{job}-{uuid.uuid4().hex}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a state store provider.

    The streams drop redelivered commands by ``seq`` with no watermark, so
    their state holds every seq ever seen and only grows. Spark's default
    provider keeps all of it in executor memory; RocksDB keeps it on the
    executors' disks and snapshots it to the query's checkpoint location, so
    the state may outgrow memory and still survive a lost executor. A
    provider the session already names is left as it is.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``, restartable from ``checkpoint``."""
    ensure_disk_backed_state(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
