"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` is too permissive for a raw layer: it accepts single quotes and ``NaN``,
ignores trailing content after the first value, and rewrites ``1.50`` as ``1.5``. These functions
return null for anything that is not exactly one valid JSON value of the expected shape, and
preserve numeric literals as written.

Running a regex over the whole input costs more than parsing it, so each function tries a fast path
first and falls back to the slow path only for inputs where the fast path could be wrong.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from hoplake.schema import columns, text_columns

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An arbitrary token that distinguishes content injected for parsing from the original input.
_SENTINEL = "@5c1e7a94d2b8f630@"

_STRING_CONTENT_PATTERN = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]+|"(?>{_STRING_CONTENT_PATTERN})")*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])'
_OBJECT_SEPARATOR_PATTERN = r"\}\s*+,\s*+\{"

# Match values whose numeric literals the parser may rewrite, before and after parsing.
_LOSSY_RAW_PATTERN = r'":\s*+(?:[\[{]|-0|-?\d++[.eE])'
_LOSSY_PARSED_PATTERN = r'^(?:[\[{"]|0\z|-?\d++\.)'

# Up to this many fields, checking each parsed value is cheaper than scanning the raw text once.
_FIELD_COUNT_THRESHOLD = 4

_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return _parse_single_object(text, ["id"]).isNotNull()


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of string fields, or return null for any other input.

    Fields match keys exactly. Missing keys become null, non-string values are returned as JSON
    text, duplicate keys use the last value, and extra keys are dropped.
    """
    with_exact_numbers = _let(
        _parse_single_object(_quote_numbers(text), fields),
        lambda record: _unquote_fields(record, fields),
    )
    parsed = _parse_single_object(text, fields)
    if len(fields) > _FIELD_COUNT_THRESHOLD:
        return F.when(_has_lossy_raw_values(text), with_exact_numbers).otherwise(parsed)

    def reparse_if_lossy(record: Column) -> Column:
        return F.when(
            _has_lossy_parsed_values(record, fields), with_exact_numbers
        ).otherwise(record)

    return _let(parsed, reparse_if_lossy)


def count_objects(text: Column) -> Column:
    """Return the length of a JSON array of objects, or null for any other input."""
    return F.array_size(_parse_object_array(text, ["id"]))


def parse_objects(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects into ``parse_object`` structs, or return null if invalid."""
    with_exact_numbers = F.transform(
        _parse_object_array(_quote_numbers(text), fields),
        lambda record: _unquote_fields(record, fields),
    )

    def reparse_if_lossy(records: Column) -> Column:
        may_be_lossy = F.exists(
            records, lambda record: _has_lossy_parsed_values(record, fields)
        )
        return F.when(may_be_lossy, with_exact_numbers).otherwise(records)

    return _let(_parse_object_array(text, fields), reparse_if_lossy)


def split_objects(text: Column, count: Column | None = None) -> Column:
    """Split a valid JSON array of objects into one single-line JSON string per element.

    Elements are always separated by ``},{``. If splitting on it yields as many fragments as the
    array has elements, there were no false matches, and the fragments are the elements exactly as
    written. Pass ``count`` if the result of ``count_objects`` is already available.
    """
    count = count_objects(text) if count is None else count

    def restore_braces(fragment: Column, is_first: Column, is_last: Column) -> Column:
        opening = F.when(is_first, "").otherwise("{")
        closing = F.when(is_last, "").otherwise("}")
        braced = F.concat(opening, fragment, closing)
        return F.when(is_first | is_last, F.btrim(braced, F.lit("[] \t"))).otherwise(
            braced
        )

    def build_elements(fragments: Column) -> Column:
        size = F.size(fragments)
        elements = F.transform(
            fragments, lambda x, i: restore_braces(x, i == 0, i == size - 1)
        )
        return F.when(size == count, elements).otherwise(_minify_elements(text))

    return _let(
        F.split(replace_line_breaks(text), _OBJECT_SEPARATOR_PATTERN), build_elements
    )


def object_shape(text: Column) -> Column:
    """Return a JSON object's keys and type markers for grouping, or null for any other input.

    Every string is prefixed with a space, so the first character of a parsed value identifies its
    JSON type. Use ``shape_members`` to decode the result.
    """
    tagged = F.when(
        text.contains('\\"'),
        F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '" $1"'),
    ).otherwise(F.replace(text, F.lit('"'), F.lit('" ')))

    def extract_shape(pair: Column) -> Column:
        members, sentinel = F.get(pair, 0), F.get(pair, 1)
        first_chars = F.transform(
            F.map_values(members), lambda value: value.substr(1, 1)
        )
        shape = F.struct(
            F.map_keys(members).alias("keys"), first_chars.alias("initials")
        )
        return F.when(
            F.map_contains_key(sentinel, _SENTINEL) & members.isNotNull(), shape
        )

    data_type = MapType(StringType(), StringType())
    return _let(
        _parse_with_sentinel(tagged, data_type, f'{{"{_SENTINEL}":""}}'), extract_shape
    )


def shape_members(shape: Column) -> Column:
    """Return a ``key_name``, ``value_kind`` struct for each distinct key of an ``object_shape``."""
    keys = shape["keys"]
    type_map = F.create_map(
        *[F.lit(x) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for x in pair]
    )

    def build_member(key: Column, first_char: Column) -> Column:
        json_type = F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))
        return F.struct(
            F.substr(key, F.lit(2)).alias("key_name"),
            F.when(first_char.isNull(), "null")
            .otherwise(json_type)
            .alias("value_kind"),
        )

    def is_last_occurrence(_member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), keys[index])

    return F.filter(
        F.zip_with(keys, shape["initials"], build_member), is_last_occurrence
    )


def encode_object(fields: Sequence[str]) -> Column:
    """Serialize the named columns to a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. JSON treats them alike, so value and validity don't change."""
    has_breaks = text.contains("\n") | text.contains("\r")
    return F.when(has_breaks, F.regexp_replace(text, "[\r\n]", "\t")).otherwise(text)


def minify_nested_fields(text: Column, fields: Sequence[str]) -> Column:
    """Minify a valid JSON object if any of the given fields contains an array or an object.

    This makes the string value of a nested field independent of the source's whitespace.
    """
    may_be_nested = (
        text.contains("[") | text.contains(":{") | _has_whitespace_before(text, "{")
    )
    is_nested = may_be_nested & text.rlike(rf'"(?:{"|".join(fields)})"\s*+:\s*+[\[{{]')
    minified = _minify_elements(F.concat(F.lit("["), text, F.lit("]")))[0]
    return F.when(is_nested, minified).otherwise(text)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(
    text: Column, data_type: DataType, sentinel_json: str
) -> Column:
    """Parse ``[text, sentinel_json]``. The sentinel is second if the text is a single value."""
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    schema = columns(**{_SENTINEL: ArrayType(data_type), "error": StringType()})
    return _let(
        F.from_json(
            wrapped,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        ),
        lambda parsed: F.when(parsed["error"].isNull(), parsed[_SENTINEL]),
    )


def _parse_single_object(text: Column, fields: Sequence[str]) -> Column:
    key = fields[0]
    return _let(
        _parse_with_sentinel(text, text_columns(*fields), f'{{"{key}":"{_SENTINEL}"}}'),
        lambda pair: F.when(F.get(pair, 1)[key] == _SENTINEL, F.get(pair, 0)),
    )


def _parse_object_array(text: Column, fields: Sequence[str]) -> Column:
    key = fields[0]

    def extract_if_valid(pair: Column) -> Column:
        elements = F.get(pair, 0)
        sentinel = F.get(F.get(pair, 1), 0)
        return F.when(
            (sentinel[key] == _SENTINEL) & ~F.exists(elements, F.isnull), elements
        )

    data_type = ArrayType(text_columns(*fields))
    return _let(
        _parse_with_sentinel(text, data_type, f'[{{"{key}":"{_SENTINEL}"}}]'),
        extract_if_valid,
    )


def _minify_elements(json_array: Column) -> Column:
    """Return the array's elements as minified JSON strings, preserving numeric literals."""
    return F.transform(
        F.from_json(_quote_numbers(json_array), "array<string>"), _unquote_numbers
    )


def _has_whitespace_before(text: Column, char: str) -> Column:
    return reduce(or_, (text.contains(whitespace + char) for whitespace in " \t\r\n"))


def _has_lossy_raw_values(text: Column) -> Column:
    return text.rlike(_LOSSY_RAW_PATTERN) | _has_whitespace_before(text, ":")


def _has_lossy_parsed_values(record: Column, fields: Sequence[str]) -> Column:
    return reduce(or_, (record[name].rlike(_LOSSY_PARSED_PATTERN) for name in fields))


def _quote_numbers(text: Column) -> Column:
    """Wrap each number in a sentinel-delimited string so the parser preserves it verbatim."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"')


def _unquote_numbers(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"?{_SENTINEL}([-+.eE0-9]+){_SENTINEL}"?', "$1")
    return F.when(text.contains(_SENTINEL), restored).otherwise(text)


def _unquote_fields(record: Column, fields: Sequence[str]) -> Column:
    restored = [_unquote_numbers(record[name]).alias(name) for name in fields]
    return F.when(record.isNotNull(), F.struct(*restored))
