"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import unique_column_name

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add or replace columns from the fields of an expensive struct, evaluated once per row.

    Predicate pushdown would move a later filter below a plain projection and evaluate the struct
    a second time, but the filter cannot be pushed below a generator.
    """
    temp_col = unique_column_name("result", df)
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, F.explode(F.array(struct)))
        .withColumns(fields)
        .drop(temp_col)
    )
