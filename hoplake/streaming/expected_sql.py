"""DuckDB SQL over the input tables for each stream's expected output once it has caught up."""

from hoplake.sql_parts import (
    ACCEPTED_CTE,
    CLEANED_COLUMNS,
    IS_COMPLETE,
    FIELDS,
    GOLD_COUNTS,
    GROUP,
    LINE_RECORDS_CTE,
    MERGED_SILVER_CTE,
    PAGES_CTE,
    LATEST_CHANGES_CTE,
    latest_partition_rows_sql,
)

STREAM_PAGE_INGEST = f"""
WITH {PAGES_CTE}
SELECT run_date, attempt, page, pos, record_json ->> '$.id' AS id, record_json FROM page_records
"""

STREAM_SILVER = f"""
WITH {LINE_RECORDS_CTE}
SELECT {CLEANED_COLUMNS} FROM (SELECT DISTINCT snapshot_date, {FIELDS} FROM line_records WHERE {IS_COMPLETE})
"""

STREAM_GOLD_COUNTS = GOLD_COUNTS

STREAM_LATEST_GOLD = f"""
WITH {ACCEPTED_CTE}
SELECT {GROUP}, snapshot_date AS source_date, count(*) AS brewery_count
FROM ({latest_partition_rows_sql("accepted")}) GROUP BY ALL
"""

STREAM_CURRENT_RECORDS = (
    f"WITH {LATEST_CHANGES_CTE} SELECT {FIELDS}, change_id, changed_at FROM survivors"
)

STREAM_LIVE_COUNTS = f"""
WITH {MERGED_SILVER_CTE}
SELECT {GROUP}, count(*) AS brewery_count FROM merged_silver GROUP BY ALL
"""

STREAM_CHANGE_WINDOWS = """
SELECT date_trunc('hour', changed_at) AS window_start, country, count(*) AS change_count,
       count(*) FILTER (is_delete) AS delete_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM brewery_changes) GROUP BY ALL
"""
