"""Dashboard star schema: daily facts, and location and type dimensions with surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from hoplake.operators.joins import join_materialized
from hoplake.operators.ranking import with_running_totals
from hoplake.operators.records import filter_complete_records, deduplicate_with_counts
from hoplake.operators.timeline import Timeline
from hoplake.schema import CITY_KEYS, GOLD_KEYS, columns, combine_schemas, text_columns
from hoplake.scratch import materialize, scratch_scope
from hoplake.sources.lake import Lake
from hoplake.sources.tables import PartitionedTable, Table

# Natural key columns of each dimension.
DIMENSIONS = {"location": CITY_KEYS, "type": ("brewery_type",)}

_FACT_SCHEMA = columns(
    snapshot_date=DateType(),
    id=StringType(),
    location_key=LongType(),
    type_key=LongType(),
)


def dimension_table(lake: Lake, name: str) -> Table:
    """Return a dimension table: one row per member, with ``<name>_key`` numbered from 1."""
    schema = combine_schemas(
        columns(**{f"{name}_key": LongType()}), text_columns(*DIMENSIONS[name])
    )
    return lake.table("gold", f"dim_{name}", schema)


def facts_table(lake: Lake) -> PartitionedTable:
    """Return the fact table: one row per date and silver row, with location and type keys."""
    return lake.split_table(
        "gold", "fact_listings", _FACT_SCHEMA, "snapshot_date", gather=False
    )


def load_star(lake: Lake, snapshots: DataFrame) -> None:
    """Insert new dimension members and overwrite the fact partitions for the snapshots' dates.

    Surrogate keys are assigned in order of first-seen date, then natural key, and never change.
    Dimensions are written before facts, so a failed load leaves no orphaned facts.
    """
    with scratch_scope(lake.spark):
        records = materialize(
            deduplicate_with_counts(
                filter_complete_records(snapshots), "snapshot_date", "id", *GOLD_KEYS
            )
        )
        facts = records
        for name, natural_keys in DIMENSIONS.items():
            dimension = dimension_table(lake, name)
            _add_dimension_members(dimension, records)
            facts = join_materialized(facts, dimension.read(), natural_keys)
        facts_table(lake).replace_splits(facts, Timeline.of(snapshots).dates)


def read_star(lake: Lake) -> DataFrame:
    """Return the facts joined to their dimensions."""
    facts = facts_table(lake).read()
    for name in DIMENSIONS:
        facts = join_materialized(
            facts, dimension_table(lake, name).read(), [f"{name}_key"]
        )
    return facts


def _add_dimension_members(dimension: Table, records: DataFrame) -> None:
    surrogate_key, *natural_keys = dimension.schema.names
    existing = dimension.read()
    incoming = records.groupBy(*natural_keys).agg(
        F.min("snapshot_date").alias("first_date")
    )
    new_members = materialize(
        join_materialized(incoming, existing, natural_keys, "left_anti")
    )
    if not new_members.isEmpty():
        order_by = ["first_date", *map(F.asc_nulls_last, natural_keys)]
        numbered = with_running_totals(new_members, [], order_by, {"place": F.lit(1)})
        dimension.replace(
            existing.union(
                numbered.select(F.col("place") + existing.count(), *natural_keys)
            )
        )
