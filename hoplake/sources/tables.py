"""File-based Parquet and JSON tables that preserve existing data when a write fails."""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from hoplake.errors import PartitionLayoutError
from hoplake.frames import create_local_df
from hoplake.functions.keys import partition_folder_key
from hoplake.location import Location
from hoplake.schema import columns, combine_schemas
from hoplake.session import SKEW_JOIN_CONF, small_scan_partitions_conf, preferring
from hoplake.sources import swaps

log = logging.getLogger(__name__)

# File name glob for each format. A cluster may be configured to compress text output.
FILE_FORMATS = {
    "parquet": "*.parquet",
    "json": "*.json{,.bz2,.deflate,.gz,.lz4,.snappy,.zst}",
}

_FILE_POSITION_SCHEMA = columns(file_path=StringType(), row_index=LongType())

# File-open overhead dominates for small files, so parallelize even small writes across cores.
_SPREAD_SMALL_WRITES_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# By default, Spark launches one file listing task per table folder.
_FILE_LISTING_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class Table:
    """A file-based table whose columns are resolved by name and which is overwritten in full."""

    def __init__(
        self, folder: Location, schema: StructType, file_format: str = "parquet"
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown format {file_format!r}; use {' or '.join(FILE_FORMATS)}"
            )
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return swaps.resolve_read_location(self.folder).exists()

    def read(self) -> DataFrame:
        """Recursively read all files in the table's format, ignoring other files.

        Columns missing from a file are null unless a ``column=value`` folder supplies them.
        Returns an empty DataFrame if the table does not exist.
        """
        folder = swaps.resolve_read_location(self.folder)
        if not folder.exists():
            return self.empty()
        df = self._load([folder], recursiveFileLookup=not _has_hive_partitions(folder))
        return df.select(*self.schema.names)

    def read_or_warn(self) -> DataFrame:
        """Read the table and warn if it is empty, which often indicates a wrong path."""
        df = self.read()
        if df.isEmpty():
            log.warning("no %s data under %s", self.file_format, self.folder)
        return df

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_local_df(self.spark, [], self.schema)

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored by the last ``replace``."""
        notes_file = swaps.resolve_read_location(self.folder) / "_notes"
        return json.loads(notes_file.read_bytes()) if notes_file.exists() else {}

    def replace(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> str:
        """Overwrite the table with ``df`` and optional ``notes`` metadata, and return its URI."""
        with swaps.replacing(self.folder) as staging_dir:
            self._write(df, staging_dir, "errorifexists")
            if notes is not None:
                (staging_dir / "_notes").write_text(json.dumps(notes))
        return self.folder.uri

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        swaps.recover(self.folder)
        self._write(df, self.folder, "append")

    def _load(self, folders: Sequence[Location], **options: Any) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        file_glob = FILE_FORMATS[self.file_format]
        reader = reader.options(pathGlobFilter=file_glob, mode="FAILFAST", **options)
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with preferring(self.spark, {_FILE_LISTING_PARALLELISM_KEY: parallelism}):
            return reader.load([folder.uri for folder in folders])

    def _write(self, df: DataFrame, target: Location, mode: str) -> None:
        with preferring(df.sparkSession, SKEW_JOIN_CONF):
            df.select(*self.schema.names).write.save(target.uri, self.file_format, mode)


class PartitionedTable(Table):
    """A Parquet table partitioned by the ``split_by`` column.

    Dates and numbers use Hive-style ``column=value`` folders. Arbitrary strings are unsafe as
    folder names, so they stay in the data files and the folder is ``column_key=<label>-<hash>``.
    ``then_by`` lists subpartition columns within a date or numeric partition.

    Rows are rebalanced by partition key before writing, as every task would otherwise write a
    small file to every partition. Set ``gather=False`` to skip that shuffle when each write
    touches only a few large partitions.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        split_by: str,
        *,
        then_by: Sequence[str] = (),
        gather: bool = True,
    ):
        super().__init__(folder, schema)
        self.split_by = split_by
        self._then_by = then_by
        self._gather = gather
        self._is_text = schema[split_by].dataType == StringType()
        self._folder_column = f"{split_by}_key" if self._is_text else split_by

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without opening other files."""
        return self._scan(partition_values, StructType())

    def read_with_files(self, partition_values: Collection | None = None) -> DataFrame:
        """Like ``read``, but include each row's ``file_path`` and ``row_index``."""
        return self._scan(partition_values, _FILE_POSITION_SCHEMA)

    def values_in(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``, one per folder a write would touch."""
        return [value for (value,) in df.select(self.split_by).distinct().collect()]

    def subfolder_values(self, partition_value: Any) -> list[str]:
        """List a partition's values of the first ``then_by`` column, as written in folder names."""
        (name,) = self._folder_names([partition_value])
        return [
            entry.name.partition("=")[2] for entry in (self.folder / name).entries()
        ]

    def overwrite_splits(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without archiving the old data.

        Intended for data derived from another table, where an interrupted write can be retried.
        """
        swaps.recover(self.folder)
        self._check_layout()
        self._write(df, self.folder, "overwrite")

    def replace_splits(self, df: DataFrame, partition_values: Collection) -> None:
        """Replace the given partitions, removing any that have no rows in ``df``.

        Each partition is swapped separately without data loss, so ``df`` may read from this table.
        """
        self._check_layout()
        with swaps.replacing_splits(
            self.folder, self._folder_names(partition_values)
        ) as staging_dir:
            self._write(df, staging_dir, "errorifexists")

    def repack_splits(self, df: DataFrame, rows_per_file: int) -> None:
        """Rewrite the partitions present in ``df``, which the caller has already repartitioned."""
        self._check_layout()
        with swaps.replacing_splits(self.folder, set()) as staging_dir:
            self._save(
                self._with_folder(df), staging_dir, maxRecordsPerFile=rows_per_file
            )

    def _scan(
        self, partition_values: Collection | None, metadata_schema: StructType
    ) -> DataFrame:
        root, stranded_partitions = swaps.resolve_read_location(
            self.folder
        ), swaps.find_stranded_partitions(self.folder)
        scan_dirs, metadata_cols = [root], [
            f"_metadata.{name}" for name in metadata_schema.names
        ]
        if self._is_text and _has_hive_partitions(root):
            df = self._load([root]).select(*self.schema.names, *metadata_cols)
            return (
                df
                if partition_values is None
                else df.filter(F.col(self.split_by).isin(*partition_values))
            )
        if partition_values is not None:
            names = self._folder_names(partition_values)
            scan_dirs = [root / name for name in sorted(names)]
            stranded_partitions = [
                partition
                for partition in stranded_partitions
                if partition.name in names
            ]

        def read_folders(base_path: Location, folders: list[Location]) -> DataFrame:
            options = (
                {"recursiveFileLookup": True}
                if self._is_text
                else {"basePath": base_path.uri}
            )
            return self._load(folders, **options).select(
                *self.schema.names, *metadata_cols
            )

        dfs = [
            read_folders(partition.parent, [partition])
            for partition in stranded_partitions
        ]
        if existing_dirs := [folder for folder in scan_dirs if folder.exists()]:
            dfs.append(read_folders(root, existing_dirs))
        if not dfs:
            return create_local_df(
                self.spark, [], combine_schemas(self.schema, metadata_schema)
            )
        return reduce(DataFrame.union, dfs)

    def _write(self, df: DataFrame, target: Location, mode: str) -> None:
        keyed_df = self._with_folder(df)
        if self._gather:
            keyed_df = rebalance_by_key(keyed_df, self._folder_column)
        self._save(keyed_df, target, mode, partitionOverwriteMode="dynamic")

    def _save(
        self,
        keyed_df: DataFrame,
        target: Location,
        mode: str = "errorifexists",
        **options: Any,
    ) -> None:
        conf = SKEW_JOIN_CONF
        if self._gather:
            conf = (
                conf
                | _SPREAD_SMALL_WRITES_CONF
                | small_scan_partitions_conf(self.spark)
            )
        writer = keyed_df.write.options(**options).partitionBy(
            self._folder_column, *self._then_by
        )
        with preferring(keyed_df.sparkSession, conf):
            writer.parquet(target.uri, mode)

    def _folder_value(self) -> Column:
        value = F.col(self.split_by)
        return partition_folder_key(value) if self._is_text else value

    def _with_folder(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).withColumn(
            self._folder_column, self._folder_value()
        )

    def _folder_names(self, partition_values: Collection) -> set[str]:
        schema = StructType([self.schema[self.split_by]])
        values_df = create_local_df(
            self.spark, [(value,) for value in partition_values], schema
        )
        keys = values_df.select(self._folder_value().cast("string")).collect()
        return {f"{self._folder_column}={key}" for (key,) in keys}

    def _check_layout(self) -> None:
        """Reject data outside the expected partitions, which an overwrite would duplicate."""
        for entry in self.folder.children():
            column, separator, _ = entry.name.partition("=")
            if column != self._folder_column and (
                separator or entry.name.endswith(".parquet")
            ):
                raise PartitionLayoutError(
                    f"{entry} is not part of a table split by {self.split_by}"
                )


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Shuffle each key's rows into one partition, splitting skewed keys across several."""
    return df.hint("rebalance", key)


def _has_hive_partitions(folder: Location) -> bool:
    """Return whether another tool partitioned the data into Hive-style ``column=value`` folders."""
    partition_count = folder.count("[^_.]*=*") - folder.count("[^_.]*_key=*")
    if 0 < partition_count < folder.count("{[^_.]*=*,[^_.]*.parquet}"):
        raise PartitionLayoutError(
            f"{folder} has column=value folders beside data that is not split so"
        )
    return partition_count > 0
