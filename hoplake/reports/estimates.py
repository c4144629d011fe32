"""Approximate reports computed from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.operators.counts import daily_counts
from hoplake.operators.records import filter_records_with_id
from hoplake.schema import CITY_KEYS, text_columns

# 2**15 registers: 32 KB per sketch and a standard error of 0.6%.
_HLL_PRECISION = 15

# A frequent-items sketch of this size has a maximum error of 0.035% of the total row count.
_TRACKED_CITIES = 10_000
_MERGE_GROUPS = 256

# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def id_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of ids per date and country."""
    sketch = F.hll_sketch_agg("id", _HLL_PRECISION)
    groups = filter_records_with_id(snapshots).groupBy("snapshot_date", "country")
    return groups.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def ids_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct listing counts per country from ``id_sketches``."""
    country_window = Window.partitionBy("country").orderBy("snapshot_date")
    cumulative_sketch = F.hll_union_agg("sketch").over(
        country_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.withColumn("so_far", cumulative_sketch).select(
        "snapshot_date",
        "country",
        "row_count",
        _estimate_distinct_count(F.col("sketch")).alias("ids_on_date"),
        _estimate_distinct_count(F.col("so_far")).alias("ids_to_date"),
    )


def dominant_cities(snapshots: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find cities with at least ``min_share`` of all raw rows, shuffling only sketches.

    There are no false negatives, but cities below the threshold by no more than the sketch's error
    bound may also be returned.
    """
    cutoff = min_share - 3.5 / _TRACKED_CITIES
    if cutoff < 3.5 / _TRACKED_CITIES:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch; count exactly"
        )
    max_tracked = F.lit(_TRACKED_CITIES)
    top_k = F.lit(int(1 / cutoff) + 1)
    city_key = F.to_json(F.struct(*CITY_KEYS))
    # Merge the per-partition sketches in two stages to limit the final task's fan-in.
    merged = (
        snapshots.filter(F.isnotnull("city"))
        .select(
            city_key.alias("city"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col("city"), max_tracked
            ).alias("sketch"),
        )
        # A global aggregate would emit a row even for empty input, which the sketch merge rejects.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        merged.select("total", frequent_items)
        .filter(F.col("count") >= F.col("total") * cutoff)
        .select(F.from_json("item", text_columns(*CITY_KEYS)).alias("place"), "count")
        .select("place.*", F.col("count").alias("approx_rows"))
    )


def city_size_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate daily quantiles of breweries per city, for use as colour scale class breaks."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_quantiles = (
        daily_counts(snapshots.filter(F.isnotnull("city")), *CITY_KEYS)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("city_count"),
            F.percentile_approx("brewery_count", fractions, _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
    )
    percentile_no = F.lit(list(percentiles))[F.col("index")].alias("percentile_no")
    return daily_quantiles.select(
        "*", F.posexplode("sizes").alias("index", "city_size")
    ).select("snapshot_date", percentile_no, "city_count", "city_size")


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a deterministic distinct count estimate from a HyperLogLog sketch.

    An unmerged sketch's estimate depends on input order; unioning it with itself avoids that.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
