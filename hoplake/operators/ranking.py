"""Ranks and running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank_no``.

    For limits up to 1,000, Spark also applies the limit map-side, so a skewed group shuffles at
    most ``limit`` rows per task.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums: ``running`` through the current row, ``overall`` for the whole group.

    ``order_by`` must be unique within a group. A plain window would sort an entire group in one
    task. Instead, rows are range-partitioned into evenly sized blocks that are summed separately.
    Groups that span multiple blocks then add the subtotals of their other blocks as offsets.
    """
    overall = overall or {}
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    ).withColumn("group", group_key)

    measures = {**running, **overall}
    block_window = Window.partitionBy("group", "block")
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: F.sum(measure).over(running_window if name in running else block_window)
        + F.coalesce(f"carried_{name}", F.lit(0))
        for name, measure in measures.items()
    }
    # Only a block's first and last groups can span blocks, so at most two rows each are broadcast.
    offsets = F.broadcast(_compute_block_offsets(partitioned_df, running, overall))
    totals_df = partitioned_df.join(offsets, ["group", "block"], "left").withColumns(
        totals
    )
    return totals_df.select(*df.columns, *measures)


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` (lower middle for even counts) and ``value_count``."""
    frequencies = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    frequency = F.col("frequency")
    ranked_df = with_running_totals(
        frequencies,
        keys,
        [value_col],
        {"last_rank": frequency},
        {"value_count": frequency},
    )
    median_rank = F.expr("(value_count + 1) div 2")
    is_median = median_rank.between(
        F.col("last_rank") - frequency + 1, F.col("last_rank")
    )
    return ranked_df.filter(is_median).select(
        *keys, F.col(value_col).alias("median"), "value_count"
    )


def _compute_block_offsets(
    partitioned_df: DataFrame,
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    subtotals = [
        F.sum(measure).alias(name) for name, measure in {**running, **overall}.items()
    ]
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned_df.groupBy("group", "block")
        .agg(*subtotals)
        .select(
            "group",
            "block",
            F.count("*").over(group_window).alias("block_count"),
            *(
                F.sum(name).over(preceding_window).alias(f"carried_{name}")
                for name in running
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(f"carried_{name}")
                for name in overall
            ),
        )
        .filter(F.col("block_count") > 1)
        .drop("block_count")
    )
