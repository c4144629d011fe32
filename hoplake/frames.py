"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from driver-side rows without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_expensive_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    With ``withColumns``, predicate pushdown moves a later filter on such a column below the
    projection, so the same text is parsed twice. The filter cannot be pushed below a generator.
    """
    values = F.struct(*(expr.alias(name) for name, expr in expressions.items()))
    passthrough_cols = [name for name in df.columns if name not in expressions]
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
