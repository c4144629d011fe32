"""A data lake of named tables in bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoplake.location import Location
from hoplake.schema import GOLD_SCHEMA, RESPONSE_SCHEMA, SILVER_SCHEMA
from hoplake.scratch import scratch_folder
from hoplake.sources.snapshots import SnapshotStore
from hoplake.sources.tables import PartitionedTable, Table

LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Resolves tables by layer and name.

    Tables are stored at ``<root>/<layer>/<name>``. ``path_overrides`` relocates a layer or a single
    table: use ``{"gold": uri}`` for a separate storage container, or ``{"silver/breweries": uri}``
    to read Parquet files written by another tool in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._places = {layer: self.root / layer for layer in LAYERS}
        for logical_path, uri in (path_overrides or {}).items():
            _check_layer(logical_path.partition("/")[0])
            self._places[logical_path] = Location(spark, uri)

    @classmethod
    def temporary(
        cls, spark: SparkSession, path_overrides: Mapping[str, str] | None = None
    ) -> Lake:
        """Create a lake in shared scratch storage, which is removed when the application exits."""
        return cls(spark, scratch_folder(spark, "lake").uri, path_overrides)

    @property
    def bronze(self) -> SnapshotStore:
        """The raw daily snapshots."""
        return SnapshotStore(self.folder("bronze", "breweries"))

    @property
    def responses(self) -> PartitionedTable:
        """All live API responses, including failures, partitioned by run date and attempt."""
        location = self.folder("bronze", "responses")
        return PartitionedTable(
            location, RESPONSE_SCHEMA, "run_date", then_by=["attempt"], gather=False
        )

    @property
    def silver(self) -> PartitionedTable:
        """The cleaned records, partitioned by country."""
        return self.silver_by("country")

    def silver_by(self, partition_col: str) -> PartitionedTable:
        """Return silver partitioned by any record field. Each partitioning is a separate table."""
        name = (
            "breweries"
            if partition_col == "country"
            else f"breweries_by_{partition_col}"
        )
        return self.split_table("silver", name, SILVER_SCHEMA, partition_col)

    @property
    def gold(self) -> Table:
        """Brewery counts by location and type, in descending order of count."""
        return self.table("gold", "brewery_counts", GOLD_SCHEMA)

    def folder(self, layer: str, name: str) -> Location:
        """Resolve a table's storage location."""
        _check_layer(layer)
        if not name or "/" in name or name.startswith(("_", ".")):
            raise ValueError(f"{name!r} is not a table name")
        return self._places.get(f"{layer}/{name}", self._places[layer] / name)

    def table(
        self, layer: str, name: str, schema: StructType, file_format: str = "parquet"
    ) -> Table:
        """Return an unpartitioned table that is overwritten in full."""
        return Table(self.folder(layer, name), schema, file_format)

    def split_table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_col: str,
        *,
        gather: bool = True,
    ) -> PartitionedTable:
        """Return a table that is partitioned by ``partition_col`` and overwritten per partition."""
        return PartitionedTable(
            self.folder(layer, name), schema, partition_col, gather=gather
        )

    def store(
        self, layer: str, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> str:
        """Overwrite the named table with ``df`` and return its location."""
        return self.table(layer, name, df.schema, file_format).replace(df)

    def load(
        self, layer: str, name: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table, resolving columns by name.

        If there is no data, log a warning and return an empty DataFrame.
        """
        return self.table(layer, name, schema, file_format).read_or_warn()


def _check_layer(layer: str) -> None:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; use one of {LAYERS}")
