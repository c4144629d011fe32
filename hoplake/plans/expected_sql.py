"""Reference DuckDB SQL over the input tables for the expected results of this package's queries."""

from hoplake.operators.expected_sql import SERIALIZE_JSON_RECORDS
from hoplake.sql_parts import (
    ACCEPTED_CTE,
    CLEANED_COLUMNS,
    IS_COMPLETE,
    DAILY_LISTINGS_CTE,
    DATES_CTE,
    DECODED_FIELDS,
    FIELDS,
    GOLD_COUNTS,
    GROUP,
    LINE_RECORDS_CTE,
    MERGED_SILVER_CTE,
    PAGES_CTE,
    POINTS_CTE,
    latest_partition_rows_sql,
)

_SILVER_AFTER_LOADS = f"""silver AS (
    SELECT {FIELDS}, snapshot_date AS source_date FROM (SELECT {CLEANED_COLUMNS} FROM loaded)
    UNION ALL
    SELECT {FIELDS}, NULL FROM silver_store ANTI JOIN loaded USING (country))"""

BRONZE_JOB = f"""
WITH {PAGES_CTE}
SELECT strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day, page, pos, record_json ->> '$.id' AS id,
       len(list_distinct(json_keys(record_json)))::INTEGER AS key_count, record_json
FROM page_records WHERE is_counted AND is_published
"""

SNAPSHOT_JSON_EXPORT = f"""
SELECT strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day, record_json ->> '$.id' AS id,
       record_json ->> '$.name' AS name, 16 AS key_count, record_json
FROM ({SERIALIZE_JSON_RECORDS})
"""

BRONZE_HISTORY_SCAN = f"WITH {LINE_RECORDS_CTE} SELECT * FROM line_records"

SILVER_JOB = f"""
WITH {LINE_RECORDS_CTE},
loaded AS (
    SELECT DISTINCT snapshot_date, {FIELDS} FROM line_records
    WHERE {IS_COMPLETE} AND snapshot_date = (SELECT max(snapshot_date) FROM sound_dates)),
{_SILVER_AFTER_LOADS}
SELECT {FIELDS} FROM silver
"""

SILVER_FULL_REFRESH = f"""
WITH {ACCEPTED_CTE}
SELECT {FIELDS} FROM (SELECT {CLEANED_COLUMNS} FROM accepted)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
"""

SILVER_BY_STATE = f"""
WITH accepted AS (
    SELECT DISTINCT * FROM brewery_snapshots
    WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND state IS NOT NULL)
SELECT {FIELDS}, snapshot_date AS source_date
FROM (SELECT {CLEANED_COLUMNS} FROM ({latest_partition_rows_sql("accepted", "state")}))
"""

SILVER_BACKFILL = f"""
WITH {ACCEPTED_CTE}, loaded AS ({latest_partition_rows_sql("accepted")}), {_SILVER_AFTER_LOADS}
SELECT * FROM silver
"""

SILVER_GUARDED_BACKFILL = f"""
WITH RECURSIVE {ACCEPTED_CTE},
loads AS (
    SELECT country, snapshot_date, count(*) AS size,
           row_number() OVER (PARTITION BY country ORDER BY snapshot_date) AS load_no
    FROM accepted GROUP BY country, snapshot_date),
held AS (
    SELECT country, 0::BIGINT AS load_no, NULL::DATE AS snapshot_date,
           (SELECT count(*) FROM silver_store WHERE silver_store.country = loads.country) AS size
    FROM loads WHERE load_no = 1
    UNION ALL
    SELECT country, loads.load_no,
           if(loads.size * 100 >= held.size * 80, loads.snapshot_date, held.snapshot_date),
           if(loads.size * 100 >= held.size * 80, loads.size, held.size)
    FROM held JOIN loads USING (country) WHERE loads.load_no = held.load_no + 1),
final AS (SELECT country, max(snapshot_date) AS snapshot_date FROM held GROUP BY country),
loaded AS (SELECT * FROM accepted SEMI JOIN final USING (country, snapshot_date)),
{_SILVER_AFTER_LOADS}
SELECT * FROM silver
"""

SILVER_QUARANTINE = f"""
WITH {LINE_RECORDS_CTE},
verdicts AS (
    SELECT line_id,
           CASE WHEN line_id > min(line_id) OVER (PARTITION BY snapshot_date, {FIELDS})
                    THEN 'duplicate'
                WHEN name IS NULL THEN 'no_name'
                WHEN brewery_type IS NULL THEN 'no_type'
                WHEN country IS NULL THEN 'no_country' END AS verdict
    FROM line_records)
SELECT line_id, snapshot_date, CASE WHEN is_object THEN verdict ELSE 'malformed' END AS reason,
       record_json
FROM lines LEFT JOIN verdicts USING (line_id)
WHERE reason IS NOT NULL
"""

SILVER_UPSERT_CHANGES = f"WITH {MERGED_SILVER_CTE} SELECT * FROM merged_silver"

SILVER_MERGE_SNAPSHOTS = f"""
WITH {DAILY_LISTINGS_CTE}
SELECT {FIELDS}, min(snapshot_date) OVER listing AS first_seen, snapshot_date AS last_seen,
       count(*) OVER listing AS dates_seen,
       snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) AS is_listed
FROM daily_listings
WINDOW listing AS (PARTITION BY id)
QUALIFY snapshot_date = max(snapshot_date) OVER listing
"""

RECORD_HISTORY = f"""
WITH {DATES_CTE}, {DAILY_LISTINGS_CTE},
runs AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY {FIELDS} ORDER BY date_no) AS run
    FROM daily_listings JOIN dates USING (snapshot_date)),
versions AS (
    SELECT {FIELDS}, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_date
    FROM runs GROUP BY {FIELDS}, run)
SELECT {FIELDS}, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INTEGER AS version_no,
       valid_from, next_date AS valid_to
FROM versions JOIN dates ON snapshot_date = last_date
"""

LEGACY_MIGRATION = f"""
WITH legacy AS (
    SELECT DISTINCT {FIELDS}
    FROM (SELECT * FROM silver_store WHERE false UNION ALL BY NAME SELECT * FROM silver_legacy)
    WHERE {IS_COMPLETE} AND id <> '')
SELECT *, 'store' AS origin FROM silver_store
UNION ALL
SELECT {CLEANED_COLUMNS}, 'legacy' FROM legacy ANTI JOIN silver_store USING (id)
"""

GOLD_JOB = GOLD_COUNTS

GOLD_INCREMENTAL_REFRESH = f"""
SELECT {GROUP}, count(*) AS brewery_count, source_date AS refreshed_on
FROM ({SILVER_BACKFILL}) GROUP BY ALL
"""

GOLD_HISTORY = f"""
WITH {ACCEPTED_CTE}
SELECT snapshot_date, {GROUP}, count(*) AS brewery_count FROM accepted GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
WITH {POINTS_CTE}
SELECT CASE grouping(country, state, brewery_type)
           WHEN 7 THEN 'total' WHEN 6 THEN 'type' WHEN 3 THEN 'country'
           WHEN 2 THEN 'country_type' WHEN 1 THEN 'state' ELSE 'state_type' END AS view_name,
       country, state, brewery_type, count(*) AS brewery_count,
       count(*) FILTER (is_point) AS point_count
FROM located
GROUP BY GROUPING SETS ((), (brewery_type), (country), (country, brewery_type), (country, state),
                        (country, state, brewery_type))
"""

MEDALLION_RUN = f"""
WITH {PAGES_CTE},
records AS (
    SELECT run_date AS snapshot_date, {DECODED_FIELDS}
    FROM page_records WHERE is_counted AND is_published),
accepted AS (SELECT DISTINCT * FROM records WHERE {IS_COMPLETE})
SELECT {GROUP}, count(*) AS brewery_count FROM ({latest_partition_rows_sql("accepted")}) GROUP BY ALL
"""

MEDALLION_RESTART = f"""
WITH {LINE_RECORDS_CTE},
accepted AS (
    SELECT DISTINCT snapshot_date, {FIELDS}
    FROM line_records SEMI JOIN sound_dates USING (snapshot_date) WHERE {IS_COMPLETE}),
loaded AS ({latest_partition_rows_sql("accepted")}),
{_SILVER_AFTER_LOADS}
SELECT country, source_date, count(*) AS silver_rows,
       count(DISTINCT (state, city, brewery_type)) AS gold_groups, count(*) AS gold_total
FROM silver GROUP BY ALL
"""

BRONZE_RETENTION = f"""
WITH sources AS (
    SELECT max(snapshot_date) AS source_date
    FROM brewery_snapshots WHERE {IS_COMPLETE} GROUP BY country),
days AS (
    SELECT snapshot_date, (max(snapshot_date) OVER () - snapshot_date)::INTEGER AS age_days,
           count(*) AS row_count
    FROM brewery_snapshots GROUP BY snapshot_date),
judged AS (
    SELECT snapshot_date, age_days, count(source_date) AS source_countries, row_count
    FROM days LEFT JOIN sources ON source_date = snapshot_date GROUP BY ALL)
SELECT snapshot_date, age_days, source_countries,
       CASE WHEN age_days <= 7 THEN 'recent' WHEN source_countries > 0 THEN 'needed'
            ELSE 'expired' END AS verdict,
       row_count AS rows_before,
       CASE WHEN verdict = 'expired' THEN 0 ELSE row_count END AS rows_after
FROM judged
"""

SILVER_LOAD_LOG = f"""
WITH {ACCEPTED_CTE}, {DATES_CTE},
versions AS (
    SELECT since, country, to_json([{FIELDS}]) AS record, count(*) AS copies
    FROM (SELECT snapshot_date AS since, {FIELDS} FROM (SELECT {CLEANED_COLUMNS} FROM accepted)
          UNION ALL SELECT DATE '0001-01-01', {FIELDS} FROM silver_store)
    GROUP BY ALL),
loads AS (
    SELECT snapshot_date, country, max(since) AS new_since,
           max(since) FILTER (since < snapshot_date) AS old_since
    FROM dates JOIN versions ON since <= snapshot_date GROUP BY ALL),
compared AS (
    SELECT snapshot_date, loads.country, new_since, record,
           sum(CASE WHEN since = old_since THEN copies ELSE 0 END) AS old_copies,
           sum(CASE WHEN since = new_since THEN copies ELSE 0 END) AS new_copies
    FROM loads JOIN versions ON versions.country = loads.country GROUP BY ALL)
SELECT snapshot_date, country,
       CASE WHEN new_since < snapshot_date THEN 'kept' WHEN sum(old_copies) > 0 THEN 'replaced'
            ELSE 'created' END AS action,
       sum(old_copies)::BIGINT AS rows_before, sum(new_copies)::BIGINT AS rows_after,
       sum(least(old_copies, new_copies))::BIGINT AS rows_unchanged
FROM compared GROUP BY snapshot_date, country, new_since
"""

DASHBOARD_STAR_SCHEMA = f"""
WITH {ACCEPTED_CTE},
facts AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY country, state, city) AS location_since,
           min(snapshot_date) OVER (PARTITION BY brewery_type) AS type_since
    FROM accepted)
SELECT snapshot_date, id,
       dense_rank() OVER (ORDER BY location_since, country, state NULLS LAST, city NULLS LAST)
           AS location_key,
       dense_rank() OVER (ORDER BY type_since, brewery_type) AS type_key, {GROUP}
FROM facts
"""
