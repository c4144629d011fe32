"""Input tables for the built-in queries, each a Parquet file or directory under one base path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoplake import schema


@dataclass(frozen=True)
class InputTable:
    """A table stored as ``<name>.parquet``. Uses Parquet schema merging if no schema is given."""

    name: str
    schema: StructType | None

    def path(self, base_dir: str) -> str:
        return f"{base_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        if self.schema is None:
            return spark.read.parquet(self.path(base_dir), mergeSchema=True)
        return spark.read.schema(self.schema).parquet(self.path(base_dir))


API_PAGES = InputTable("api_pages", schema.RESPONSE_SCHEMA)
BRONZE_LINES = InputTable("bronze_lines", schema.RAW_LINE_SCHEMA)
SNAPSHOTS = InputTable("brewery_snapshots", schema.DATED_RECORD_SCHEMA)
SILVER_STORE = InputTable("silver_store", schema.RECORD_SCHEMA)
SILVER_LEGACY = InputTable("silver_legacy", None)
CHANGES = InputTable("brewery_changes", schema.CHANGE_SCHEMA)
MATCH_LABELS = InputTable("match_labels", schema.LABELLED_PAIR_SCHEMA)

INPUT_TABLES = (
    API_PAGES,
    BRONZE_LINES,
    SNAPSHOTS,
    SILVER_STORE,
    SILVER_LEGACY,
    CHANGES,
    MATCH_LABELS,
)
