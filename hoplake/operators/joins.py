"""Null-safe joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import quoted_col, unique_column_name
from hoplake.location import Location
from hoplake.scratch import materialize
from hoplake.session import get_broadcast_threshold, get_shuffle_partitions

_HOT_KEY_ROWS = 10_000
_MIN_HOT_KEY_SAMPLES = 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_key_names = {
        key: unique_column_name(f"right_{key}", left, right) for key in keys
    }
    condition = [
        F.col(key).eqNullSafe(F.col(name)) for key, name in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), condition, how).drop(
        *right_key_names.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a per-key aggregate so its size is known, then call ``join_materialized``."""
    return join_materialized(df, materialize(summary_df), keys, how)


def join_materialized(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a materialized table with few rows per key.

    The table is broadcast if its files fit within the session's broadcast threshold. Otherwise,
    hot keys are salted across the shuffle partitions and their matching rows are replicated for
    each salt value. Adaptive query execution alone can miss this skew because it measures
    compressed bytes, and duplicate rows compress to almost nothing.
    """
    if fits_broadcast(materialized_df):
        return join_null_safe(df, F.broadcast(materialized_df), keys, how)
    hot_key_hashes = find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return join_null_safe(df, materialized_df, keys, how)

    # Equal keys have equal hashes only if they have the same type on both sides.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    num_buckets = F.when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salt_col = unique_column_name("salt", df, materialized_df)
    replicated_df = materialized_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(
        with_round_robin_salt(df, salt_col, num_buckets),
        replicated_df,
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def with_round_robin_salt(
    df: DataFrame, salt_col: str, num_buckets: Column
) -> DataFrame:
    """Add a salt column that spreads rows, including duplicates, over 0 to ``num_buckets`` - 1.

    Each partition is sorted first to make the salt deterministic. A retried task may receive its
    rows in a different order and would otherwise route some of them to different partitions.
    """
    sort_cols = [_to_sortable(quoted_col(column), dtype) for column, dtype in df.dtypes]
    sorted_df = df.sortWithinPartitions(F.xxhash64(*sort_cols), *sort_cols)
    return sorted_df.withColumn(
        salt_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_buckets)
    )


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], crowd: int = _HOT_KEY_ROWS
) -> list[int]:
    """Return the ``xxhash64`` of hot keys, those with roughly ``crowd`` rows or more.

    Only the most frequent keys are returned, up to twice the number of shuffle partitions. Any
    other key has fewer than half the rows of an average partition. As with range partition bounds,
    the counts are estimated by sampling, with minimal shuffle. Keys several times over the
    threshold are almost never missed, and the estimate does not affect query results.
    """
    sample_fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / crowd)
    sample_counts = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= sample_fraction * crowd).orderBy(
        F.desc("count")
    )
    return [
        key_hash
        for key_hash, _ in hot_keys.take(2 * get_shuffle_partitions(df.sparkSession))
    ]


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table's files fit within the session's broadcast threshold."""
    spark = materialized_df.sparkSession
    threshold = get_broadcast_threshold(spark)
    file_sizes = (
        Location(spark, unquote(file)).size() for file in materialized_df.inputFiles()
    )
    return all(total <= threshold for total in accumulate(file_sizes, initial=0))


def _to_sortable(column: Column, dtype: str) -> Column:
    return column.cast("string") if "map<" in dtype or "variant" in dtype else column
