"""Result tables kept up to date by streaming queries.

A stateful query (aggregation, de-duplication) holds its running result in
Spark's state store, which its checkpoint restores after a stop.  The sink
here writes the query's output after each micro-batch as one snapshot folder
named by the batch id, overwriting it when a batch is replayed, so a replay
after a failure can neither lose nor double rows.  Readers take the
snapshot of the highest batch id.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from quarry.session import require_checkpoint_dir, table_path

# A micro-batch takes whole files up to this size, so the number of batches follows the data and not the number of files.
BYTES_PER_TRIGGER = 256 << 20
# State that grows with the input lies on the executors' disks, not in their heap, and each batch stores its changes only.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming job under the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int | None = None):
    """A streaming read of one Parquet table of a folder, with a declared schema.

    Without ``files_per_trigger``, a micro-batch takes files up to ``BYTES_PER_TRIGGER``.

    The table may be one file or a folder of part files.  A file stream takes a
    single file only through a pattern, so the last letter is written as one.
    """
    stream = spark.readStream.schema(schema)
    if files_per_trigger is None:
        stream = stream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    else:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{table_path(folder, table)[:-1]}[t]")


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's output as snapshot ``batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def run_available(stream_writer, checkpoint: str):
    """Start a query on everything available now, wait for it and return it."""
    settings = SparkSession.active().conf
    before = {name: settings.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        settings.set(name, value)
    try:
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            settings.unset(name) if value is None else settings.set(name, value)
    query.awaitTermination()
    return query


def _read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The snapshot with the highest batch id (below ``before``, if given), or an empty table if none was written."""
    snaps = _read_parts(spark, path)
    if snaps is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        snaps = snaps.where(F.col("batch") < before)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch")
