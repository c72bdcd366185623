"""Run a job as a Structured Streaming query over a file source directory.

After a restart, Spark's checkpoint replays a batch ID with the same files and state. Writes to
the job's tables are idempotent, so reprocessing that batch is safe.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.plans.batches import TableJob
from ledgerwatch.settings import get_shuffle_partitions
from ledgerwatch.sources import files
from ledgerwatch.sources.replay import split_into_batches
from ledgerwatch.workspace import scratch_scope

# State grows with the feed, so keep it on executor disks unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Every partition has a state store to open and commit, even if it is empty.
_REPLAYED_BYTES_PER_PARTITION = 16 * 2**20

_settings_lock = threading.Lock()


class StreamJob(TableJob):
    """Base class for jobs that process a stream in micro-batches.

    Attributes:
        input_schema: the declared schema of the input stream.
        arrival_order: the columns that define arrival order.
    """

    input_schema: str
    arrival_order: Sequence[str]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, whose update-mode output is passed to :meth:`apply`."""
        return stream_df

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Parquet files must land in ``input_dir`` in arrival order.

        Args:
            interval: the trigger interval, such as ``"1 minute"``. If omitted, the query
                processes all available files and stops.
            partitions: overrides the session's shuffle partition count. Fixed on the first start.
        """
        spark = self.spark
        reader = spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.transform(reader.parquet(str(input_dir)))
            .writeStream.outputMode("update")
            .foreachBatch(self._absorb)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _override_session_settings(spark, settings):
            return writer.start()

    def replay(self, table_path: str, n_batches: int = 3) -> DataFrame | None:
        """Replay a stored table through the job, one batch at a time in arrival order.

        Batches are staged in the job's folder, so repeating the call resumes an interrupted replay.
        """
        spark = self.spark
        target_partitions = (
            files.size_in_bytes(spark, table_path) // _REPLAYED_BYTES_PER_PARTITION
        )
        n_cores = spark.sparkContext.defaultParallelism
        partitions = min(max(target_partitions, n_cores), get_shuffle_partitions(spark))

        staging_dir = (
            f"{self.folder}/replays/{files.fingerprint(spark, table_path)[:16]}"
        )
        pending_dir = f"{staging_dir}/waiting"
        input_dir = f"{staging_dir}/inbox"
        if files.exists(spark, input_dir):
            self.start(input_dir, partitions=partitions).awaitTermination()
        files.make_folder(spark, input_dir)
        for batch_name in split_into_batches(
            spark, table_path, self.arrival_order, n_batches, pending_dir
        ):
            files.move(
                spark, f"{pending_dir}/{batch_name}", f"{input_dir}/{batch_name}"
            )
            self.start(input_dir, partitions=partitions).awaitTermination()
        return self.result()

    def _absorb(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, epoch_id + 1)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
