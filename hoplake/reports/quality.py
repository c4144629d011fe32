"""Data quality reports that profile the raw data and audit the silver transformations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions.cleaning import CLEANERS
from hoplake.functions.json_text import object_shape, shape_members
from hoplake.functions.keys import most_frequent, null_if_empty
from hoplake.operators.joins import join_summary
from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    deduplicate_with_counts,
    filter_records_with_id,
    rejection_reason,
    require_non_null,
)
from hoplake.schema import DATED_RECORD_SCHEMA, GOLD_KEYS, RECORD_FIELDS


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report the JSON keys and value types in each day's raw records, flagging new combinations.

    The fixed schema hides both unknown and missing keys; missing keys are reported as ``absent``.
    """
    # Most of a day's lines share a few JSON shapes, so aggregate by shape before exploding.
    shape_counts = (
        with_expensive_columns(lines, shape=object_shape(F.col("record_json")))
        .filter(F.isnotnull("shape"))
        .groupBy("snapshot_date", "shape")
        .count()
        .withColumn("members", shape_members(F.col("shape")))
    )
    absent_fields = F.transform(
        F.array_except(F.lit(list(RECORD_FIELDS)), F.col("members.key_name")),
        lambda key: F.struct(
            key.alias("key_name"), F.lit("absent").alias("value_kind")
        ),
    )
    first_seen_date = F.min("snapshot_date").over(
        Window.partitionBy("key_name", "value_kind")
    )
    return (
        shape_counts.select(
            "snapshot_date", "count", F.inline(F.concat("members", absent_fields))
        )
        .groupBy("snapshot_date", "key_name", "value_kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("is_known", F.col("key_name").isin(*RECORD_FIELDS))
        .withColumn("is_new", F.col("snapshot_date") == first_seen_date)
    )


def countries_per_day(snapshots: DataFrame) -> DataFrame:
    """Return the distinct countries per daily load, including null with ``is_written`` false."""
    countries = require_non_null(snapshots, "name", "brewery_type").select(
        "snapshot_date", "country"
    )
    return countries.distinct().withColumn("is_written", F.isnotnull("country"))


def layer_reconciliation(snapshots: DataFrame) -> DataFrame:
    """Reconcile daily raw row counts with silver and gold, breaking down dropped rows by rule."""
    reason = F.col("reason")
    record_count = F.col("records")
    in_silver = reason.isNull()

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, record_count).otherwise(0))

    group_counts = (
        deduplicate_with_counts(
            snapshots, "snapshot_date", rejection_reason().alias("reason"), *GOLD_KEYS
        )
        .groupBy("snapshot_date", "reason", *GOLD_KEYS)
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("records"))
    )
    return group_counts.groupBy("snapshot_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum(F.col("raw_rows") - record_count).alias("duplicate_rows"),
        *(
            count_records_where(reason == x).alias(x)
            for x in ("no_name", "no_type", "no_country")
        ),
        count_records_where(in_silver).alias("silver_rows"),
        F.count_distinct(F.when(in_silver, F.col("country"))).alias("country_count"),
        F.count_if(in_silver).alias("gold_groups"),
    )


def column_profile(snapshots: DataFrame) -> DataFrame:
    """Profile each raw field per day: null, blank and distinct counts, maximum length and mode."""
    value, count = F.col("value"), F.col("count")
    fields = F.posexplode(F.array(*RECORD_FIELDS)).alias("field_no", "value")
    frequencies = (
        snapshots.select("snapshot_date", fields)
        .groupBy("snapshot_date", "field_no", value)
        .count()
    )
    metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(F.when(value.isNull(), count).otherwise(0)),
        "blank_count": F.sum(F.when(F.trim(value) == "", count).otherwise(0)),
        "distinct_count": F.count(value),
        "max_length": F.max(F.length(value)),
        "top_value": most_frequent(value, count),
        "top_count": F.max(F.when(value.isNotNull(), count).otherwise(0)),
    }
    field_name = F.lit(list(RECORD_FIELDS))[F.col("field_no")].alias("field_name")
    return (
        frequencies.groupBy("snapshot_date", "field_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("snapshot_date", field_name, *metrics)
    )


def cleaning_audit(snapshots: DataFrame) -> DataFrame:
    """Return the raw and cleaned versions of every value changed by the silver cleaning rules."""
    stack_args, is_changed = [], F.lit(False)
    for name, cleaner in CLEANERS.items():
        raw, cleaned = F.col(name), cleaner(F.col(name))
        stack_args += [F.lit(name), raw, cleaned]
        is_changed |= ~raw.eqNullSafe(cleaned)
    unpivoted = F.stack(F.lit(len(CLEANERS)), *stack_args)
    return (
        deduplicate_with_counts(
            filter_complete_records(snapshots).filter(is_changed),
            "snapshot_date",
            "id",
            *CLEANERS,
        )
        .select(
            "snapshot_date",
            "id",
            unpivoted.alias("field_name", "raw_value", "clean_value"),
        )
        .filter(~F.col("raw_value").eqNullSafe(F.col("clean_value")))
    )


def gold_overcount(silver: DataFrame) -> DataFrame:
    """Find gold groups that overcount listings because gold counts rows and ids are not unique.

    Rows without an id are deduplicated by their field values.
    """
    listing_id = null_if_empty(F.col("id"))
    return (
        deduplicate_with_counts(silver, *GOLD_KEYS, "id")
        .groupBy(*GOLD_KEYS)
        .agg(
            F.sum("copies").alias("brewery_count"),
            F.count("*").alias("distinct_rows"),
            (F.count_distinct(listing_id) + F.count_if(listing_id.isNull())).alias(
                "listing_count"
            ),
        )
        .filter(F.col("brewery_count") > F.col("listing_count"))
    )


def id_conflicts(snapshots: DataFrame) -> DataFrame:
    """Find ids with conflicting records in a snapshot and the fields that differ after cleaning."""
    keys = ["snapshot_date", "id"]
    records = filter_records_with_id(snapshots)
    # Find duplicate ids from the key columns alone, so only their rows need a full comparison.
    duplicate_keys = (
        records.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    raw_variants = (
        join_summary(records, duplicate_keys, keys, "left_semi")
        .groupBy(*DATED_RECORD_SCHEMA.names)
        .count()
    )
    clean_variants = (
        clean_records(raw_variants)
        .groupBy(*DATED_RECORD_SCHEMA.names)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("raw_variants"))
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        clean_variants.groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("raw_variants").alias("raw_variants"),
            F.count("*").alias("clean_variants"),
            F.concat_ws(",", *map(get_name_if_conflicting, RECORD_FIELDS)).alias(
                "differing_fields"
            ),
        )
        .filter(F.col("raw_variants") > 1)
    )
