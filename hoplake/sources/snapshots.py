"""The bronze layer: raw JSON snapshots partitioned by date.

Native snapshots (those written by the lake) are JSON Lines under ``year=YYYY/month=MM/day=DD``.
Each line is an envelope holding the raw ``record``, including unknown keys, and its source
position where known. Nesting the record keeps its keys from colliding with the lake's metadata::

    {"page":3,"pos":17,"record":{"id":"a","name":"Kettle"}}
    malformed {"line_id":18,"record":{"id":"b","na}

Spark's JSON reader skips blank lines and ignores trailing text after a record. Each line is
therefore validated once, on write, and anything that is not a JSON object gets a prefix that
guarantees a parse failure.

A snapshot may instead consist of ``.json`` files exported by another tool, each a JSON array or
JSON Lines, in the same folder or under a plain ``YYYY/MM/DD``. These are validated on every read.
"""

import re
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from hoplake.errors import (
    PartitionLayoutError,
    MalformedSnapshotError,
    MissingSnapshotError,
    task_failures_as,
)
from hoplake.frames import create_local_df
from hoplake.functions import json_text
from hoplake.functions.keys import date_parts
from hoplake.location import Location
from hoplake.operators.records import parse_lines
from hoplake.schema import (
    RECORD_SCHEMA,
    RECORD_FIELDS,
    columns,
    combine_schemas,
    text_columns,
)
from hoplake.session import preferring
from hoplake.sources import swaps

_DATE_SCHEMA = columns(snapshot_date=DateType())
_DATE_PARTITION_SCHEMA = columns(
    year=IntegerType(), month=IntegerType(), day=IntegerType()
)
_POSITION_SCHEMA = columns(page=LongType(), pos=IntegerType(), line_id=LongType())
_LINE_SCHEMA = combine_schemas(
    _DATE_SCHEMA, _POSITION_SCHEMA, columns(record_json=StringType())
)
_POSITIONED_RECORD_SCHEMA = combine_schemas(
    _DATE_SCHEMA, _POSITION_SCHEMA, RECORD_SCHEMA
)
_ENVELOPE_SCHEMA = combine_schemas(_POSITION_SCHEMA, columns(record=RECORD_SCHEMA))
_SUSPECT_JSON_SCHEMA = text_columns("doubtful_json")

_RECORD_KEY = '"record":'
_MALFORMED_PREFIX = "malformed "

# The error class that Spark's JSON reader raises for a malformed line.
_PARSE_ERROR_CLASS = "MALFORMED_RECORD_IN_PARSING"

_OWN_FILES = "part-*.txt*"
_EXPORTED_FILES = "*.json"

# Concurrent writers keep one file open per date, so tasks can skip sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class SnapshotStore:
    """Reads and writes the raw daily snapshots under a root folder."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    def day_folder(self, day: date) -> Location:
        """Return the partition folder that the lake writes to for the given date."""
        return self.folder / f"year={day.year:04}/month={day.month:02}/day={day.day:02}"

    def dates(self) -> list[date]:
        """Return the sorted dates of all snapshots, including empty ones."""
        folders = [self.folder]
        for col_name in _DATE_PARTITION_SCHEMA.names:
            entries = (entry for folder in folders for entry in folder.entries())
            folders = [
                entry
                for entry in entries
                if re.fullmatch(rf"({col_name}=)?\d+", entry.name)
            ]
        return sorted(
            {date(*map(int, re.findall(r"\d+", folder.uri)[-3:])) for folder in folders}
        )

    def write(
        self,
        lines_df: DataFrame,
        *,
        validated: bool = False,
        empty_days: Collection[date] = (),
    ) -> None:
        """Overwrite only the date partitions in ``lines_df``, committing once all are written.

        Expects ``snapshot_date`` and ``record_json``, and optionally ``page`` and ``pos`` or
        ``line_id``. Set ``validated`` to skip validation if every record is a known JSON object.
        Dates in ``empty_days`` get an empty snapshot, which is distinct from a missing one.
        """
        serialized_df = _serialize_lines(lines_df, validated)
        if empty_days:
            dates_df = create_local_df(
                self.spark, [(day,) for day in empty_days], _DATE_SCHEMA
            )
            serialized_df = serialized_df.union(dates_df.withColumn("value", F.lit("")))
        output_df = serialized_df.withColumns(date_parts(F.col("snapshot_date"))).drop(
            "snapshot_date"
        )
        writer = output_df.write.partitionBy(*_DATE_PARTITION_SCHEMA.names).mode(
            "overwrite"
        )
        with preferring(self.spark, _CONCURRENT_WRITERS_CONF):
            writer.option("partitionOverwriteMode", "dynamic").text(self.folder.uri)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read one row per line for the given dates (default: all), including malformed lines.

        Returns ``snapshot_date``, ``page``, ``pos``, ``line_id`` and ``record_json``.
        """
        native_days, dfs = self._locate(days)
        if native_days:
            lines_df = self._scan(native_days, "text", text_columns("value")).filter(
                "value != ''"
            )
            dfs.append(
                lines_df.select("snapshot_date", *_deserialize_line(F.col("value")))
            )
        return self._union(dfs, _LINE_SCHEMA)

    def records(
        self,
        days: Collection[date] | None = None,
        *,
        strict: bool = False,
        every_line: bool = False,
    ) -> DataFrame:
        """Like ``read``, but parse ``record_json`` into the sixteen record fields.

        Malformed lines are dropped by default. With ``strict``, they fail the Spark action that
        reads them, which ``translate_parse_errors`` converts to ``MalformedSnapshotError``.

        With ``every_line``, they are kept as rows with null fields. ``doubtful_json`` then holds
        the text of each potentially malformed line: those that failed to parse, and all exported
        lines.
        """
        native_days, export_dfs = self._locate(days)
        error_expr = F.raise_error(_PARSE_ERROR_CLASS) if strict else None
        suspect_schema = _SUSPECT_JSON_SCHEMA if every_line else StructType()
        dfs = [
            parse_lines(lines_df, on_malformed=error_expr) for lines_df in export_dfs
        ]
        if every_line:
            dfs = [df.withColumnRenamed("record_json", "doubtful_json") for df in dfs]
        else:
            dfs = [df.filter(F.isnotnull("record")) for df in dfs]
        if native_days:
            mode = (
                "FAILFAST"
                if strict
                else "PERMISSIVE" if every_line else "DROPMALFORMED"
            )
            options = {
                "columnNameOfCorruptRecord": "doubtful_json",
                **json_text.STRICT_JSON_OPTIONS,
            }
            native_df = self._scan(
                native_days,
                "json",
                combine_schemas(_ENVELOPE_SCHEMA, suspect_schema),
                mode=mode,
                **options,
            )
            dfs.append(_restore_unparsed_lines(native_df) if every_line else native_df)
        output_cols = [
            "snapshot_date",
            *_POSITION_SCHEMA.names,
            "record.*",
            *suspect_schema.names,
        ]
        return self._union(
            [df.select(*output_cols) for df in dfs],
            combine_schemas(_POSITIONED_RECORD_SCHEMA, suspect_schema),
        )

    def retire(self, day: date) -> None:
        """Remove a snapshot from bronze in one step by moving its files to the archive."""
        for folder in reversed(self._folders_of(day)):
            if folder.exists():
                swaps.archive(folder, self.folder, day.isoformat())

    def _folders_of(self, day: date) -> list[Location]:
        """Return the candidate folders for a date. The native layout takes precedence."""
        return [self.day_folder(day), self.folder / day.isoformat().replace("-", "/")]

    def _locate(
        self, days: Collection[date] | None
    ) -> tuple[list[date], list[DataFrame]]:
        """Return the native snapshot dates and a DataFrame of lines for each exported snapshot."""
        native_days, export_dfs = [], []
        for day in self.dates() if days is None else days:
            native_dir = self.day_folder(day)
            export_dirs = (
                folder
                for folder in self._folders_of(day)
                if folder.count(_EXPORTED_FILES)
            )
            if native_dir.count(_OWN_FILES):
                if native_dir.count(_EXPORTED_FILES):
                    raise PartitionLayoutError(
                        f"{native_dir} holds an export beside the lake's own snapshot"
                    )
                native_days.append(day)
            elif folder := next(export_dirs, None):
                export_dfs.append(_read_exported_lines(folder, day))
            else:
                raise MissingSnapshotError(f"no snapshot for {day} under {self.folder}")
        return native_days, export_dfs

    def _scan(
        self, days: Sequence[date], file_format: str, schema: StructType, **options: str
    ) -> DataFrame:
        df = self.spark.read.load(
            [self.day_folder(day).uri for day in days],
            file_format,
            combine_schemas(schema, _DATE_PARTITION_SCHEMA),
            basePath=self.folder.uri,
            pathGlobFilter=_OWN_FILES,
            **options,
        )
        return df.withColumn(
            "snapshot_date", F.make_date(*_DATE_PARTITION_SCHEMA.names)
        )

    def _union(self, dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], schema)
        )


def translate_parse_errors(day: date) -> AbstractContextManager[None]:
    """Raise ``MalformedSnapshotError`` if a strict read in the block hits a malformed line."""
    error = MalformedSnapshotError(f"a line of the snapshot of {day} is no JSON object")
    return task_failures_as(error, mentioning=_PARSE_ERROR_CLASS)


def _read_exported_lines(folder: Location, day: date) -> DataFrame:
    """Read exported files, exploding valid arrays of objects and reading the rest line by line."""
    value = F.col("value")
    file_path = F.col("_metadata.file_path")
    lines_df = folder.spark.read.text(folder.uri, pathGlobFilter=_EXPORTED_FILES)
    if array_files := _find_json_array_files(lines_df):
        files_df = folder.spark.read.text(
            folder.uri, wholetext=True, pathGlobFilter=_EXPORTED_FILES
        )
        text = F.ltrim(value, F.lit("\N{BYTE ORDER MARK}"))
        split_lines = F.split(F.regexp_replace(text, r"(\r\n?|\n)\z", ""), r"\r\n?|\n")
        is_array = json_text.count_objects(text).isNotNull()
        elements = F.when(is_array, json_text.split_objects(text)).otherwise(
            split_lines
        )
        elements_df = files_df.filter(file_path.isin(array_files)).select(
            F.explode(elements)
        )
        lines_df = lines_df.filter(~file_path.isin(array_files)).union(elements_df)
    null_position_cols = [
        F.lit(None).cast(field.dataType) for field in _POSITION_SCHEMA
    ]
    return lines_df.select(F.lit(day), *null_position_cols, value).toDF(
        *_LINE_SCHEMA.names
    )


def _find_json_array_files(lines_df: DataFrame) -> list[str]:
    """Return the files that start with ``[`` and end with ``]``. Only these are read whole."""
    content = F.btrim("value", F.lit(" \t\N{BYTE ORDER MARK}"))
    line_order = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    brackets_df = lines_df.filter(content != "").select(
        "_metadata.file_path",
        line_order.alias("place"),
        content.startswith("[").alias("opens"),
        content.endswith("]").alias("closes"),
    )
    is_bracketed = (F.min_by("opens", "place") & F.max_by("closes", "place")).alias(
        "is_bracketed"
    )
    files_df = brackets_df.groupBy("file_path").agg(is_bracketed).filter("is_bracketed")
    return [row.file_path for row in files_df.collect()]


def _serialize_lines(lines_df: DataFrame, validated: bool) -> DataFrame:
    """Wrap each line in its envelope, returning ``snapshot_date`` and the ``value`` to write."""
    raw_json = F.col("record_json")
    text = F.col("text")
    is_valid = F.col("is_valid")
    normalized_json = F.when(
        is_valid, json_text.minify_nested_fields(raw_json, RECORD_FIELDS)
    )
    checked_df = (
        lines_df.withColumn(
            "is_valid", F.lit(True) if validated else json_text.is_object(raw_json)
        )
        .withColumn("text", normalized_json.otherwise(raw_json))
        .withColumn("text", json_text.replace_line_breaks(text))
    )
    position_cols = [
        name for name in _POSITION_SCHEMA.names if name in lines_df.columns
    ]
    position_json = (
        F.concat(F.lit(f'"{c}":'), F.col(c).cast("string"), F.lit(","))
        for c in position_cols
    )
    prefix = F.when(is_valid, "{").otherwise(_MALFORMED_PREFIX + "{")
    line = F.concat_ws("", prefix, *position_json, F.lit(_RECORD_KEY), text, F.lit("}"))
    return checked_df.select("snapshot_date", line.alias("value"))


def _deserialize_line(line: Column) -> list[Column]:
    """Invert ``_serialize_lines``. Text before the first ``_RECORD_KEY`` is envelope metadata."""
    header = F.substring_index(line, _RECORD_KEY, 1)
    position_cols = [
        F.regexp_substr(header, F.lit(rf'(?<="{field.name}":)-?\d+'))
        .cast(field.dataType)
        .alias(field.name)
        for field in _POSITION_SCHEMA
    ]
    start = F.length(header) + len(_RECORD_KEY) + 1
    return [
        *position_cols,
        F.substr(line, start, F.length(line) - start).alias("record_json"),
    ]


def _restore_unparsed_lines(df: DataFrame) -> DataFrame:
    """Unwrap the raw text of corrupt records and null out any partially parsed fields."""
    corrupt_line = F.col("doubtful_json")
    *_, raw_json = _deserialize_line(corrupt_line)
    record = F.when(corrupt_line.isNull(), F.col("record"))
    return df.withColumns({"record": record, "doubtful_json": raw_json})
