"""Daily HyperLogLog sketches of ids, stored so distinct counts need not rescan old snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from hoplake.operators.timeline import Timeline
from hoplake.reports.estimates import id_sketches
from hoplake.schema import columns
from hoplake.sources.lake import Lake
from hoplake.sources.tables import PartitionedTable

_SKETCH_SCHEMA = columns(
    snapshot_date=DateType(),
    country=StringType(),
    row_count=LongType(),
    sketch=BinaryType(),
)


def id_sketches_table(lake: Lake) -> PartitionedTable:
    return lake.split_table("gold", "id_sketches", _SKETCH_SCHEMA, "snapshot_date")


def write_id_sketches(lake: Lake, snapshots: DataFrame) -> None:
    """Write the id sketches, overwriting only the date partitions present in ``snapshots``."""
    id_sketches_table(lake).replace_splits(
        id_sketches(snapshots), Timeline.of(snapshots).dates
    )
