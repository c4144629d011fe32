"""Column names and schemas for source records and derived tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_columns(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return columns(**dict.fromkeys(names, StringType()))


def combine_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas."""
    return StructType([field for schema in schemas for field in schema])


def project_schema(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


# Brewery record fields in storage order. All are strings, including the coordinates.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Listing attributes: all record fields except the ID.
LISTING_FIELDS = RECORD_FIELDS[1:]

STATE_KEYS = ("country", "state")
CITY_KEYS = (*STATE_KEYS, "city")
GOLD_KEYS = (*CITY_KEYS, "brewery_type")
FETCH_KEYS = ("run_date", "attempt")
PAGE_KEYS = (*FETCH_KEYS, "page")

# Number of records on a full API page.
PAGE_SIZE = 200

RECORD_SCHEMA = text_columns(*RECORD_FIELDS)
FINGERPRINT_SCHEMA = columns(high=LongType(), low=LongType())

# Input schemas.
RESPONSE_SCHEMA = columns(
    run_date=DateType(),
    attempt=LongType(),
    page=LongType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)
RAW_LINE_SCHEMA = columns(
    line_id=LongType(), snapshot_date=DateType(), record_json=StringType()
)
DATED_RECORD_SCHEMA = combine_schemas(columns(snapshot_date=DateType()), RECORD_SCHEMA)
CHANGE_SCHEMA = combine_schemas(
    columns(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        is_delete=BooleanType(),
    ),
    RECORD_SCHEMA,
)
LABELLED_PAIR_SCHEMA = columns(
    pair_id=LongType(),
    left_id=StringType(),
    right_id=StringType(),
    same_site=BooleanType(),
)

# Lake table schemas. Silver rows carry lineage: the writing job and the source snapshot, if any.
SILVER_SCHEMA = combine_schemas(
    RECORD_SCHEMA, columns(origin=StringType(), source_date=DateType())
)
GOLD_SCHEMA = combine_schemas(
    text_columns(*GOLD_KEYS), columns(brewery_count=LongType())
)
MAP_POINT_SCHEMA = combine_schemas(
    text_columns("id", "name", "brewery_type"),
    columns(latitude=DoubleType(), longitude=DoubleType()),
)
