"""Continuous polling over landed responses with Structured Streaming.

Landed responses are read as a file stream with their declared schema. The
stream tells which files landed; ``foreachBatch`` hands these to
``process_landings``, which reads of them what each step needs. The stream's checkpoint records which files were handled, and every write is a
partition of the batch id, so a stopped and restarted query resumes after the
last committed batch and a retried batch rewrites instead of appending twice.

State lives in tables, not in the streaming state store: the alert log and
the histories are the state, read back by each batch, so state size never
limits the stream and nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheetpulse.plans.cycle import Dimensions, create_state, process_landings
from sheetpulse.schemas import LANDED_POLL
from sheetpulse.sources.polls import plain_path, read_polls
from sheetpulse.sources.state import StateStore


def landed_stream(
    spark: SparkSession, landings: str, files_per_batch: int | None = None
) -> DataFrame:
    """Landed responses as a stream, read with their declared schema.

    ``landings`` is a folder of Parquet files, or a pattern of paths; only a
    pattern can name a single file, as a stream watches folders.
    """
    reader = spark.readStream.schema(LANDED_POLL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landings)


def start_polling(
    spark: SparkSession,
    landing_folder: str,
    store: StateStore,
    dims: Dimensions,
    checkpoint: str,
    interval: str | None = "60 seconds",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the polling stream; ``interval=None`` handles what has landed and stops."""
    create_state(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = [plain_path(name) for name, in batch.distinct().collect()]
        if files:
            process_landings(read_polls(spark, *files), batch_id, store, dims)

    writer = landed_stream(spark, landing_folder, files_per_batch).select("_metadata.file_path").writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    landing_folder: str,
    store: StateStore,
    dims: Dimensions,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Handle everything landed so far, then stop."""
    query = start_polling(spark, landing_folder, store, dims, checkpoint, None, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
