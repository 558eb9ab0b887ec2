"""Running restart-safe Structured Streaming jobs over landed files.

Source progress lives in the query's checkpoint folder; every micro-batch
writes through keyed, idempotent upserts (or epoch-scoped overwrites), so a
batch replayed after a failure changes nothing it had already written.
State therefore lives in the lake itself or in a state store without a
watermark and accepts any lateness: replies landing hours late still reach
their own hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Files taken into one micro-batch; a backlog is worked off in many of them.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def table_stream(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """One stored table of ``base_dir`` read as a file stream."""
    return file_stream(spark, base_dir, schema, f"{name}*.parquet", files_per_batch)


def run_until_drained(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    Rerunning with the same checkpoint resumes after the last committed
    batch; a scheduler can call this every minute, or a long-running
    deployment can use a processing-time trigger with the same ``process``.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
