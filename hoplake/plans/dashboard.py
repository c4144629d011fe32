"""Publishes the two tables that the dashboard reads."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from hoplake.reports.distribution import dashboard_counts
from hoplake.reports.maps import map_points
from hoplake.schema import MAP_POINT_SCHEMA, columns, combine_schemas, text_columns
from hoplake.sources.lake import Lake
from hoplake.sources.swaps import replacing, resolve_read_location
from hoplake.sources.tables import Table

_COUNTS_SCHEMA = combine_schemas(
    text_columns("view_name", "country", "state", "brewery_type"),
    columns(brewery_count=LongType(), point_count=LongType()),
)


def refresh_dashboard(lake: Lake) -> None:
    """Atomically replace both ``gold/dashboard/counts`` and ``gold/dashboard/points``.

    Silver's files are listed once, so both tables always reflect the same version of silver.
    """
    silver_df = lake.silver.read()
    with replacing(lake.folder("gold", "dashboard")) as staging_dir:
        dashboard_counts(silver_df).write.parquet((staging_dir / "counts").uri)
        map_points(silver_df).write.parquet((staging_dir / "points").uri)


def read_dashboard(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read the published counts and map points."""
    folder = resolve_read_location(lake.folder("gold", "dashboard"))
    return (
        Table(folder / "counts", _COUNTS_SCHEMA).read(),
        Table(folder / "points", MAP_POINT_SCHEMA).read(),
    )
