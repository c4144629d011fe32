"""DuckDB SQL fragments for the lake's business rules, shared by the ``expected_sql`` modules.

Those modules define each query's expected result in plain SQL, and the tests compare the Spark
output against them. They favour obvious correctness over performance.
"""

from hoplake.schema import GOLD_KEYS, RECORD_FIELDS

FIELDS = ", ".join(RECORD_FIELDS)
FIELDS_NULLS_LAST = ", ".join(f"{name} NULLS LAST" for name in RECORD_FIELDS)
GROUP = ", ".join(GOLD_KEYS)
COUNT_DESC_ORDER = "brewery_count DESC, " + ", ".join(
    f"{key} NULLS LAST" for key in GOLD_KEYS
)
IS_COMPLETE = "name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL"

CLEANED_COLUMNS = """* REPLACE (
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
    trim(postal_code, ' ') AS postal_code,
    CASE WHEN regexp_matches(website_url, '^https?://') THEN website_url END AS website_url)"""

DECODED_FIELDS = ", ".join(
    f"record_json ->> '$.{name}' AS {name}" for name in RECORD_FIELDS
)

LINES_CTE = """lines AS (
    SELECT *, CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT'
                   ELSE false END AS is_object
    FROM bronze_lines)"""

LINE_RECORDS_CTE = f"""{LINES_CTE},
objects AS MATERIALIZED (SELECT * FROM lines WHERE is_object),
line_records AS (SELECT line_id, snapshot_date, {DECODED_FIELDS} FROM objects),
sound_dates AS (SELECT snapshot_date FROM lines GROUP BY ALL HAVING bool_and(is_object))"""

PAGES_CTE = """bodies AS MATERIALIZED (
    SELECT DISTINCT run_date, attempt, page, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS body
    FROM api_pages),
checked_pages AS (
    SELECT *, CASE WHEN json_type(body) = 'ARRAY'
                    AND len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                   THEN json_array_length(body)::BIGINT END AS record_count
    FROM bodies),
page_ends AS (
    SELECT *, min(page) FILTER (record_count = 0) OVER (PARTITION BY run_date, attempt) AS end_page,
           row_number() OVER (PARTITION BY run_date, attempt ORDER BY page) AS page_no
    FROM checked_pages),
page_failures AS (
    SELECT *, min(page) FILTER (record_count IS NULL AND (end_page IS NULL OR page < end_page))
                  OVER (PARTITION BY run_date, attempt) AS bad_page
    FROM page_ends),
judged_pages AS (
    SELECT *, bad_page IS NULL AND (end_page IS NULL OR page < end_page) AS is_counted,
           attempt IS NOT DISTINCT FROM
               max(attempt) FILTER (bad_page IS NULL) OVER (PARTITION BY run_date) AS is_published
    FROM page_failures),
page_records AS (
    SELECT * EXCLUDE (body), unnest(range(record_count))::INTEGER AS pos,
           unnest(json_extract(body, '$[*]'))::VARCHAR AS record_json
    FROM judged_pages WHERE record_count > 0)"""

ACCEPTED_CTE = (
    f"accepted AS (SELECT DISTINCT * FROM brewery_snapshots WHERE {IS_COMPLETE})"
)

DATES_CTE = """dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
           row_number() OVER (ORDER BY snapshot_date) AS date_no
    FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots))"""

DAILY_LISTINGS_CTE = f"""daily_listings AS (
    SELECT * FROM (SELECT {CLEANED_COLUMNS} FROM brewery_snapshots WHERE {IS_COMPLETE} AND id <> '')
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY {FIELDS_NULLS_LAST}) = 1)"""

LATEST_CHANGES_CTE = f"""winners AS (
    SELECT * FROM brewery_changes WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
survivors AS (SELECT {CLEANED_COLUMNS} FROM winners WHERE NOT is_delete AND {IS_COMPLETE})"""

MERGED_SILVER_CTE = f"""{LATEST_CHANGES_CTE},
merged_silver AS (
    SELECT {FIELDS}, 'kept' AS action FROM silver_store ANTI JOIN winners USING (id)
    UNION ALL
    SELECT {FIELDS},
           CASE WHEN id IN (SELECT id FROM silver_store) THEN 'updated' ELSE 'inserted' END
    FROM survivors)"""

_DECIMAL_PATTERN = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"

POINTS_CTE = f"""located AS (
    SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS is_point
    FROM (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(latitude, '{_DECIMAL_PATTERN}')
                 THEN try_cast(latitude AS DOUBLE) END AS latitude,
            CASE WHEN regexp_full_match(longitude, '{_DECIMAL_PATTERN}')
                 THEN try_cast(longitude AS DOUBLE) END AS longitude)
        FROM silver_store)),
points AS (
    SELECT *, CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS wrapped_longitude
    FROM located WHERE is_point)"""

GOLD_COUNTS = (
    f"SELECT {GROUP}, count(*) AS brewery_count FROM silver_store GROUP BY ALL"
)


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims spaces from a string expression and lowercases it."""
    return f"lower(trim({expr}, ' '))"


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two relations."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def latest_partition_rows_sql(relation: str, partition_by: str = "country") -> str:
    """Return SQL that selects the rows with the latest ``snapshot_date`` in each partition."""
    return f"""SELECT * FROM {relation}
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY {partition_by})"""
