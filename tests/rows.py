"""Helpers for building small test tables. All names, addresses and numbers are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hoplake.schema import RECORD_FIELDS

DAY_1 = date(2024, 1, 5)
DAY_2 = date(2024, 1, 6)
DAY_3 = date(2024, 2, 1)


def record(listing_id="a", **overrides):
    """Build a record from defaults that pass silver validation, then apply ``overrides``."""
    defaults = {
        "id": listing_id,
        "name": "Kettle",
        "brewery_type": "micro",
        "country": "X",
    }
    return {**dict.fromkeys(RECORD_FIELDS), **defaults, **overrides}


def dated(day, listing_id="a", **overrides):
    return {"snapshot_date": day, **record(listing_id, **overrides)}


def make_point_record(listing_id, latitude, longitude, **overrides):
    return record(
        listing_id, latitude=str(latitude), longitude=str(longitude), **overrides
    )


def make_response(page, body, status=200, attempt=1, day=DAY_1):
    """Build a response log row, serializing ``body`` to JSON if it is a list."""
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "run_date": day,
        "attempt": attempt,
        "page": page,
        "fetched_at": datetime(2024, 1, 1),
        "http_status": status,
        "body": text,
    }


def line(line_id, day, payload):
    """Build a raw line row, serializing ``payload`` to JSON if it is a dict."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"line_id": line_id, "snapshot_date": day, "record_json": text}


def change(change_id, listing_id, hour=0, is_delete=False, **overrides):
    changed_at = datetime(2024, 1, 5, hour)
    payload = {"id": listing_id} if is_delete else record(listing_id, **overrides)
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return {**metadata, "is_delete": is_delete, **payload}


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema=None):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema and to_arrow_schema(schema)), path)


def collect_multiset(df, *columns):
    """Collect ``columns`` into a Counter keyed by tuples, or by scalars for a single column."""
    rows = df.select(*columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def list_data_files(table):
    """Return the paths of all ``part-*`` data files under the table's directory."""
    return {path for path in Path(table.folder.uri).rglob("part-*") if path.is_file()}
