"""Count aggregations, rankings and subtotals for the gold layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.ranking import with_running_totals
from hoplake.operators.records import filter_complete_records, deduplicate_with_counts
from hoplake.schema import GOLD_KEYS


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``brewery_count`` per key. All rows are counted, and null forms its own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("brewery_count"))


def gold_counts(silver: DataFrame) -> DataFrame:
    """Count rows per country, state, city and type."""
    return count_by(silver, *GOLD_KEYS)


def daily_counts(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Count the rows that a load would write to silver, per snapshot date and key."""
    records = deduplicate_with_counts(
        filter_complete_records(snapshots), "snapshot_date", *keys
    )
    return count_by(records, "snapshot_date", *keys)


def count_desc_order() -> list[Column]:
    """Return the gold sort order: count descending, with the keys as deterministic tie-breakers."""
    return [F.desc("brewery_count"), *(F.asc_nulls_last(key) for key in GOLD_KEYS)]


def top_groups(counts: DataFrame, size: int = 5) -> DataFrame:
    """Return the largest gold groups with ``rank_no``. Each task emits at most ``size`` rows."""
    nulls_last = [field for key in GOLD_KEYS for field in (F.isnull(key), F.col(key))]
    sort_key = F.struct((-F.col("brewery_count")).alias("negated_count"), *nulls_last)
    top_counts = counts.orderBy(*count_desc_order()).limit(size)
    ordered = top_counts.agg(F.sort_array(F.collect_list(sort_key)).alias("leaders"))
    return ordered.select(F.posexplode("leaders").alias("index", "leader")).select(
        (F.col("index") + 1).alias("rank_no"),
        *(f"leader.{key}" for key in GOLD_KEYS),
        (-F.col("leader.negated_count")).alias("brewery_count"),
    )


def rank_groups(counts: DataFrame) -> DataFrame:
    """Add ``rank_no`` and the cumulative brewery count, ``running_count``, to every gold group."""
    increments = {"rank_no": F.lit(1), "running_count": F.col("brewery_count")}
    return with_running_totals(counts, [], count_desc_order(), increments)


def compute_subtotals(
    groups: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    measures: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Sum the measures of pre-aggregated rows over several grouping sets in one pass.

    ``label_col`` holds the name of the grouping set; keys outside that set are null. An empty
    grouping set produces a grand total row even if the input is empty.
    """
    keys = [name for name in groups.columns if name not in measures]

    def build_group_key(name: str, grouping_keys: Sequence[str]) -> Column:
        null_key = F.lit(None).cast("string")
        values = (
            F.col(key) if key in grouping_keys else null_key.alias(key) for key in keys
        )
        return F.struct(F.lit(name).alias(label_col), *values)

    expanded = groups.select(
        F.inline(F.array(*(build_group_key(*item) for item in grouping_sets.items()))),
        *measures,
    )
    for name, grouping_keys in grouping_sets.items():
        if not grouping_keys:
            zero_row = [
                F.inline(F.array(build_group_key(name, grouping_keys))),
                *(F.lit(0) for _ in measures),
            ]
            expanded = expanded.union(
                groups.sparkSession.range(0, 1, 1, 1).select(*zero_row)
            )
    return expanded.groupBy(label_col, *keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
