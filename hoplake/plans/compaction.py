"""File compaction for the silver table, limiting both file count and file size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import join_materialized
from hoplake.scratch import materialize, scratch_scope
from hoplake.sources.lake import Lake

ROWS_PER_FILE = 100_000


def compact_silver(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact country partitions with an oversized file or over twice the target file count.

    Returns the compacted countries. Their rows are unchanged, and other partitions are untouched.
    """
    silver = lake.silver
    target_file_count = F.ceil(F.col("row_count") / rows_per_file)
    needs_compaction = (F.col("file_count") > 2 * target_file_count) | (
        F.col("largest_file_rows") > rows_per_file
    )
    with scratch_scope(lake.spark):
        to_compact_df = materialize(
            get_file_stats(lake)
            .filter(needs_compaction)
            .select("country", target_file_count.alias("shares"))
        )
        countries = silver.values_in(to_compact_df)
        if countries:
            # Hash on source file and row index so that even duplicate rows are distributed evenly
            # and the assignment is deterministic across task retries.
            salt = F.pmod(F.xxhash64("file_path", "row_index"), F.col("shares"))
            df = join_materialized(
                silver.read_with_files(countries), to_compact_df, ["country"]
            )
            silver.repack_splits(df.repartition("country", salt), rows_per_file)
    return countries


def get_file_stats(lake: Lake) -> DataFrame:
    """Return silver's ``row_count``, ``file_count`` and ``largest_file_rows`` per country."""
    files = lake.silver.read_with_files().groupBy("country", "file_path").count()
    return files.groupBy("country").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )
