"""Helpers for reading file streams and starting streaming queries that write to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoplake.location import Location
from hoplake.scratch import scratch_scope
from hoplake.sources.lake import Lake


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a directory."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so rewrite the path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start_stream(
    name: str,
    stream_df: DataFrame,
    lake: Lake,
    store: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``store``, which must be idempotent.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it stops
    after processing all available data. The checkpoint is at ``_streams/<name>`` in the lake. State
    is kept in the stream's tables, where it is queryable and needs no watermark-based eviction.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            store(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = lake.root / "_streams" / name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.uri).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
