"""DuckDB SQL over the input tables that defines the expected result of each query in this package."""

from hoplake.schema import RECORD_FIELDS
from hoplake.sql_parts import (
    CLEANED_COLUMNS,
    DECODED_FIELDS,
    FIELDS,
    GOLD_COUNTS,
    COUNT_DESC_ORDER,
    PAGES_CTE,
)

CONFORM_SCHEMA = f"""
SELECT {FIELDS}
FROM (SELECT * FROM silver_store WHERE false UNION ALL BY NAME SELECT * FROM silver_legacy)
"""

REQUIRE_NAME = "SELECT * FROM brewery_snapshots WHERE name IS NOT NULL"

REQUIRE_TYPE = "SELECT * FROM brewery_snapshots WHERE brewery_type IS NOT NULL"

DROP_NULL_PARTITION_KEY = "SELECT * FROM brewery_snapshots WHERE country IS NOT NULL"

DEDUP_ROWS = "SELECT DISTINCT * FROM brewery_snapshots"

CLEAN_COLUMNS = f"SELECT {CLEANED_COLUMNS} FROM brewery_snapshots"

PHONE_DIGITS = f"SELECT snapshot_date, id, phone FROM ({CLEAN_COLUMNS})"

TRIM_POSTAL_CODE = f"SELECT snapshot_date, id, postal_code FROM ({CLEAN_COLUMNS})"

NULL_INVALID_URL = f"SELECT snapshot_date, id, website_url FROM ({CLEAN_COLUMNS})"

URL_HAS_WEB_SCHEME = """
SELECT snapshot_date, id, regexp_matches(website_url, '^https?://') AS has_web_scheme
FROM brewery_snapshots
"""

DATE_PARTITION_PARTS = """
SELECT snapshot_date, id, strftime(snapshot_date, '%Y') AS year,
       strftime(snapshot_date, '%m') AS month, strftime(snapshot_date, '%d') AS day
FROM brewery_snapshots
"""

_JSON_MEMBERS_SQL = ", ".join(f"'{name}', {name}" for name in RECORD_FIELDS)

SERIALIZE_JSON_RECORDS = f"""
SELECT snapshot_date, json_object({_JSON_MEMBERS_SQL})::VARCHAR AS record_json FROM brewery_snapshots
"""

PARSE_JSON_RECORDS = f"""
WITH {PAGES_CTE}
SELECT run_date, attempt, page, pos, {DECODED_FIELDS} FROM page_records
"""

CONCAT_PAGES = f"""
WITH {PAGES_CTE}
SELECT run_date, attempt,
       row_number() OVER (PARTITION BY run_date, attempt ORDER BY page, pos) - 1 AS seq, record_json
FROM page_records WHERE is_counted
"""

COUNT_BY_LOCATION_TYPE = GOLD_COUNTS

SORT_BY_COUNT = f"{GOLD_COUNTS} ORDER BY {COUNT_DESC_ORDER}"
