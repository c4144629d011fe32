"""Silver jobs that merge row-level changes, leaving other listings unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.changes import get_valid_upserts, winning_changes
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.operators.records import (
    conform_to_record_schema,
    filter_records_with_id,
    silver_rows,
)
from hoplake.plans.silver import with_origin
from hoplake.schema import RECORD_FIELDS
from hoplake.scratch import materialize, scratch_scope
from hoplake.sources.lake import Lake


def apply_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Merge a change feed of inserts, updates and deletes into silver.

    A listing's latest change removes its existing rows from every country and, if it is a valid
    upsert, adds the new record. Only affected country partitions are rewritten, and the merge is
    idempotent. Returns each upserted ``id`` with its ``action``: ``updated`` or ``inserted``.
    """
    silver = lake.silver
    latest_changes_df = materialize(winning_changes(changes))
    changed_ids = latest_changes_df.select("id")
    removed_df = materialize(
        silver.read().select("id", "country").distinct().join(changed_ids, "id")
    )
    upserts_df = with_origin(
        get_valid_upserts(latest_changes_df).select(*RECORD_FIELDS), "change"
    )

    affected_countries = silver.values_in(
        removed_df.select("country").union(upserts_df.select("country"))
    )
    unchanged_df = join_materialized(
        silver.read(affected_countries), changed_ids, ["id"], "left_anti"
    )
    silver.replace_splits(unchanged_df.unionByName(upserts_df), affected_countries)

    updated_df = removed_df.select("id", F.lit("updated").alias("action")).distinct()
    return (
        upserts_df.select("id")
        .join(updated_df, "id", "left")
        .fillna({"action": "inserted"})
    )


def migrate_legacy(lake: Lake, legacy_df: DataFrame) -> None:
    """Append legacy listings missing from silver, applying the current schema and cleaning rules.

    Existing files are not rewritten, and the migration is idempotent.
    """
    with scratch_scope(lake.spark):
        existing_ids = lake.silver.read().select("id").distinct()
        candidates = silver_rows(
            filter_records_with_id(conform_to_record_schema(legacy_df))
        )
        missing_df = join_summary(candidates, existing_ids, ["id"], "left_anti")
        lake.silver.append(with_origin(missing_df, "legacy"))
