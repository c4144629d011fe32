"""Expected results for this package's queries, as DuckDB SQL over the input tables.

Sampling and approximate queries have no exact result, so no SQL; their tests check error bounds.
"""

from hoplake.reports.monitoring import KNOWN_TYPES
from hoplake.schema import RECORD_FIELDS
from hoplake.sql_parts import (
    ACCEPTED_CTE,
    CLEANED_COLUMNS,
    IS_COMPLETE,
    DAILY_LISTINGS_CTE,
    DATES_CTE,
    FIELDS,
    FIELDS_NULLS_LAST,
    GOLD_COUNTS,
    GROUP,
    COUNT_DESC_ORDER,
    LINE_RECORDS_CTE,
    PAGES_CTE,
    POINTS_CTE,
    distance_km,
    normalize_text_sql,
)

GOLD_RANKING = f"""
SELECT *, row_number() OVER ranking AS rank_no,
       sum(brewery_count) OVER ranking::BIGINT AS running_count
FROM ({GOLD_COUNTS})
WINDOW ranking AS (ORDER BY {COUNT_DESC_ORDER})
"""

TOP_GROUPS = f"""
SELECT rank_no::INTEGER AS rank_no, {GROUP}, brewery_count FROM ({GOLD_RANKING}) WHERE rank_no <= 5
"""

DISTRIBUTION_BY_STATE = """
SELECT country, state, count(*) AS brewery_count FROM silver_store GROUP BY ALL
"""

DISTRIBUTION_BY_TYPE = """
SELECT brewery_type, count(*) AS brewery_count FROM silver_store GROUP BY ALL
"""

DISTRIBUTION_BY_STATE_TYPE = """
SELECT country, state, brewery_type, count(*) AS brewery_count FROM silver_store GROUP BY ALL
"""

TYPE_MATRIX_BY_STATE = """
SELECT country, state,
       count(*) FILTER (brewery_type = 'micro') AS micro_count,
       count(*) FILTER (brewery_type = 'brewpub') AS brewpub_count,
       count(*) FILTER (brewery_type = 'large') AS large_count,
       count(*) FILTER (brewery_type = 'closed') AS closed_count,
       count(*) FILTER (brewery_type = 'contract') AS contract_count,
       count(*) FILTER (brewery_type = 'proprietor') AS proprietor_count,
       count(*) FILTER (brewery_type NOT IN
           ('micro', 'brewpub', 'large', 'closed', 'contract', 'proprietor')) AS other_count,
       count(*) AS brewery_count,
       first(brewery_type ORDER BY type_count DESC, brewery_type) AS leading_type
FROM (SELECT *, count(*) OVER (PARTITION BY country, state, brewery_type) AS type_count
      FROM silver_store)
GROUP BY ALL
"""

LOCATION_ROLLUP = """
SELECT 'world' AS level_name, NULL AS country, NULL AS state, NULL AS city,
       count(*) AS brewery_count, NULL::DOUBLE AS parent_share
FROM silver_store
UNION ALL
SELECT 'country', country, NULL, NULL, count(*), count(*) / sum(count(*)) OVER ()
FROM silver_store GROUP BY country
UNION ALL
SELECT 'state', country, state, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY country)
FROM silver_store GROUP BY country, state
UNION ALL
SELECT 'city', country, state, city, count(*),
       count(*) / sum(count(*)) OVER (PARTITION BY country, state)
FROM silver_store GROUP BY country, state, city
"""

TOP_CITIES_PER_STATE = """
WITH cities AS (
    SELECT country, state, city, count(*) AS brewery_count,
           count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS state_share
    FROM silver_store GROUP BY country, state, city)
SELECT country, state,
       row_number() OVER (PARTITION BY country, state ORDER BY brewery_count DESC, city)::INTEGER
           AS rank_no,
       city, brewery_count, state_share
FROM cities WHERE city IS NOT NULL QUALIFY rank_no <= 3
"""

CITY_CONCENTRATION = """
WITH cities AS (
    SELECT country, count(*) AS size, sum(count(*)) OVER (PARTITION BY country) AS total,
           sum(count(*)) OVER (PARTITION BY country ORDER BY count(*) DESC, state, city) AS so_far
    FROM silver_store WHERE city IS NOT NULL GROUP BY country, state, city)
SELECT country, sum(size)::BIGINT AS brewery_count, count(*) AS city_count,
       max(size / total) AS top_city_share, sum(pow(size / total, 2)) AS concentration,
       count(*) FILTER (2 * (so_far - size) < total) AS cities_for_half
FROM cities GROUP BY ALL
"""

GOLD_MERGED_SPELLINGS = f"""
SELECT nullif({normalize_text_sql("country")}, '') AS country, nullif({normalize_text_sql("state")}, '') AS state,
       nullif({normalize_text_sql("city")}, '') AS city, nullif({normalize_text_sql("brewery_type")}, '') AS brewery_type,
       count(*) AS brewery_count, count(DISTINCT spelling) AS spelling_count
FROM (SELECT *, ({GROUP}) AS spelling FROM silver_store) GROUP BY 1, 2, 3, 4
"""

MULTI_SITE_NAMES = f"""
SELECT {normalize_text_sql("name")} AS name_key, count(DISTINCT id) AS listing_count,
       count(DISTINCT ({normalize_text_sql("country")}, {normalize_text_sql("state")}, {normalize_text_sql("city")})) AS city_count,
       count(DISTINCT {normalize_text_sql("country")}) AS country_count
FROM silver_store WHERE id <> '' AND name_key <> '' AND {normalize_text_sql("city")} <> ''
GROUP BY name_key HAVING city_count >= 2
"""

CONTACT_COVERAGE = f"""
WITH {POINTS_CTE},
contacts AS (
    SELECT *, regexp_matches(phone, '[0-9]') AS has_phone,
           regexp_matches(website_url, '(?s)^https?://.') AS has_website,
           regexp_matches(address_1, '[^ ]') AND regexp_matches(postal_code, '[^ ]') AS has_address
    FROM located)
SELECT country, state, count(*) AS brewery_count, count(*) FILTER (has_phone) AS with_phone,
       count(*) FILTER (has_website) AS with_website, count(*) FILTER (has_address) AS with_address,
       count(*) FILTER (is_point) AS with_point,
       count(*) FILTER (has_phone AND has_website AND has_address AND is_point) AS with_all
FROM contacts GROUP BY ALL
"""

MAP_POINTS = (
    f"WITH {POINTS_CTE} SELECT id, name, brewery_type, latitude, longitude FROM points"
)

MAP_DENSITY_GRID = f"""
WITH {POINTS_CTE}
SELECT cells_per_degree, floor(wrapped_longitude * cells_per_degree)::INTEGER AS cell_x,
       floor(latitude * cells_per_degree)::INTEGER AS cell_y, count(*) AS point_count,
       count(DISTINCT brewery_type) AS type_count
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM points) GROUP BY ALL
"""

STATE_MAP_BUBBLES = f"""
WITH {POINTS_CTE},
angles AS (
    SELECT *, CASE WHEN is_point THEN radians(latitude) END AS phi,
           CASE WHEN is_point THEN radians(longitude) END AS lam
    FROM located),
means AS (
    SELECT country, state, count(*) AS brewery_count, count(phi) AS point_count,
           avg(cos(phi) * cos(lam)) AS x, avg(cos(phi) * sin(lam)) AS y, avg(sin(phi)) AS z
    FROM angles GROUP BY ALL),
directions AS (
    SELECT *, sqrt(x * x + y * y + z * z) >= 1e-6 AS has_direction, degrees(atan2(y, x)) AS east
    FROM means)
SELECT country, state, brewery_count, point_count,
       CASE WHEN has_direction THEN degrees(atan2(z, sqrt(x * x + y * y))) END AS center_latitude,
       CASE WHEN has_direction THEN if(east >= 180, east - 360, east) END AS center_longitude
FROM directions
"""

NEAREST_BREWERY = f"""
WITH {POINTS_CTE},
listings AS (SELECT DISTINCT id, latitude, longitude FROM points WHERE id <> ''),
candidates AS (
    SELECT own.*, other.id AS nearest_id, {distance_km("own", "other")} AS distance_km
    FROM listings own
    JOIN listings other ON other.latitude BETWEEN own.latitude - 0.5 AND own.latitude + 0.5
    WHERE other.id <> own.id AND distance_km <= 50)
SELECT * FROM listings LEFT JOIN candidates USING (id, latitude, longitude)
QUALIFY row_number()
    OVER (PARTITION BY id, latitude, longitude ORDER BY distance_km, nearest_id) = 1
"""

COORDINATE_REPAIR = f"""
WITH {POINTS_CTE},
centres AS (
    SELECT country, state, city, list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude
    FROM points GROUP BY country, state, city HAVING count(*) >= 3)
SELECT id, own.country, own.state, own.city, if(is_point, 'far', 'missing') AS problem,
       centre.latitude AS suggested_latitude, centre.longitude AS suggested_longitude,
       CASE WHEN is_point THEN {distance_km("own", "centre")} END AS distance_km
FROM located own
JOIN centres centre ON own.country = centre.country AND own.city = centre.city
                   AND own.state IS NOT DISTINCT FROM centre.state
WHERE NOT is_point OR distance_km > 100
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE dense AS (
    SELECT cell_x, cell_y, point_count FROM ({MAP_DENSITY_GRID})
    WHERE cells_per_degree = 8 AND point_count >= 2),
touching AS (
    SELECT [own.cell_x, own.cell_y] AS cell, [other.cell_x, other.cell_y] AS neighbour
    FROM dense own JOIN dense other ON other.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
    WHERE abs(own.cell_x - other.cell_x) IN (0, 1, 2879)),
reached AS (
    SELECT DISTINCT cell, cell AS origin FROM touching
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour),
regions AS (SELECT cell, min(origin) AS region FROM reached GROUP BY cell)
SELECT dense.*, region[1] AS region_x, region[2] AS region_y,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(point_count) OVER (PARTITION BY region)::BIGINT AS region_points
FROM dense JOIN regions ON cell = [cell_x, cell_y]
"""

NEAR_DUPLICATE_LISTINGS = f"""
WITH {POINTS_CTE},
listings AS (
    SELECT DISTINCT id, string_split({normalize_text_sql("name")}, '') AS letters, latitude, longitude
    FROM points WHERE id <> '' AND {normalize_text_sql("name")} <> '' AND (latitude <> 0 OR longitude <> 0)),
pairs AS (
    SELECT own.id AS left_id, other.id AS right_id, own.letters AS mine, other.letters AS theirs,
           list_distinct(own.letters || other.letters) AS alphabet
    FROM listings own
    JOIN listings other ON other.latitude BETWEEN own.latitude - 0.002 AND own.latitude + 0.002
    WHERE own.id < other.id AND {distance_km("own", "other")} <= 0.2)
-- DuckDB counts edits in bytes, so each pair is first spelt in an alphabet of one-byte letters.
SELECT left_id, right_id, min(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN mine], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], '')))::INTEGER
        AS name_edits
FROM pairs GROUP BY left_id, right_id HAVING name_edits <= 2
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT id, [phone] AS contact FROM silver_store
    WHERE id <> '' AND regexp_full_match(phone, '[0-9]{{7,}}')
      AND replace(phone, phone[1], '') <> ''
    UNION
    SELECT id, [{normalize_text_sql("country")}, {normalize_text_sql("state")}, {normalize_text_sql("city")}, {normalize_text_sql("address_1")}]
    FROM silver_store WHERE id <> '' AND {normalize_text_sql("city")} <> '' AND {normalize_text_sql("address_1")} <> ''),
anchors AS (SELECT id, min(id) OVER (PARTITION BY contact) AS neighbour FROM contacts),
links AS (SELECT id, neighbour FROM anchors UNION SELECT neighbour, id FROM anchors),
reached AS (
    SELECT DISTINCT id, id AS origin FROM silver_store WHERE id <> ''
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id
"""

_VALUE_COUNT = f"len(list_filter([{FIELDS}], lambda value: trim(value, ' ') <> ''))"

DISTINCT_SITES = f"""
SELECT cluster_id, cluster_size AS listing_count, {FIELDS}
FROM silver_store JOIN ({DUPLICATE_CLUSTERS}) USING (id)
QUALIFY row_number() OVER (
    PARTITION BY cluster_id ORDER BY {_VALUE_COUNT} DESC, {FIELDS_NULLS_LAST}) = 1
UNION ALL
SELECT DISTINCT NULL, 1, {FIELDS} FROM silver_store WHERE coalesce(id, '') = ''
"""

FETCH_PACING = """
SELECT run_date, attempt, count(DISTINCT page) AS page_count,
       greatest(max(page), 0) - count(DISTINCT page) FILTER (page >= 1) AS missing_pages,
       count(*) - count(DISTINCT page) AS repeated_responses, min(fetched_at) AS started_at,
       date_sub('second', min(fetched_at), max(fetched_at)) AS duration_seconds
FROM api_pages GROUP BY ALL
"""

CHANGE_FEED_LAG = """
WITH delivered AS (
    SELECT change_id, changed_at::DATE AS change_date,
           date_sub('second', changed_at, received_at) AS delay, count(*) AS copies
    FROM brewery_changes GROUP BY ALL)
SELECT change_date, count(*) AS change_count, sum(copies - 1)::BIGINT AS redeliveries,
       max(delay) AS max_delay_seconds,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds
FROM delivered GROUP BY change_date
"""

SILVER_RULE_CHECKS = f"""
WITH {POINTS_CTE},
findings AS (
    SELECT country, id, 'error' AS severity, unnest([
               if(NOT ({IS_COMPLETE}), 'incomplete', NULL),
               if(regexp_matches(phone, '[^0-9]'), 'uncleaned_phone', NULL),
               if(postal_code LIKE ' %' OR postal_code LIKE '% ', 'uncleaned_postal_code', NULL),
               if(NOT regexp_matches(website_url, '^https?://'), 'uncleaned_website_url', NULL)
           ]) AS rule
    FROM located
    UNION ALL
    SELECT country, id, 'warning', unnest([
               if(coalesce(id, '') = '', 'no_id', NULL),
               if(trim(name, ' ') = '', 'blank_name', NULL),
               if(brewery_type NOT IN {KNOWN_TYPES}, 'unknown_type', NULL),
               if(coalesce(trim(city, ' '), '') = '', 'no_city', NULL),
               if(state <> state_province, 'states_disagree', NULL),
               if(street <> address_1, 'streets_disagree', NULL),
               if(phone <> '' AND (NOT regexp_full_match(phone, '[0-9]{{7,}}')
                                   OR replace(phone, phone[1], '') = ''),
                  'implausible_phone', NULL),
               if(NOT is_point, 'not_on_the_map', NULL)])
    FROM located)
SELECT country, severity, rule, count(*) AS row_count, min(nullif(id, '')) AS example_id
FROM findings WHERE rule IS NOT NULL GROUP BY ALL
"""

LISTING_RETENTION = f"""
WITH listed AS (SELECT * FROM brewery_snapshots WHERE {IS_COMPLETE} AND id <> ''),
cohorts AS (
    SELECT id, min(snapshot_date) AS first_seen,
           count(*) OVER (PARTITION BY min(snapshot_date)) AS cohort_size
    FROM listed GROUP BY id)
SELECT first_seen, days.snapshot_date, count(DISTINCT listed.id) AS listed_count,
       count(DISTINCT listed.id) / max(cohort_size) AS listed_share
FROM cohorts
JOIN (SELECT DISTINCT snapshot_date FROM brewery_snapshots) days ON days.snapshot_date >= first_seen
LEFT JOIN listed ON listed.id = cohorts.id AND listed.snapshot_date = days.snapshot_date
GROUP BY ALL
"""

FETCH_OUTCOMES = f"""
WITH {PAGES_CTE},
fetches AS (
    SELECT run_date, attempt, end_page, bad_page, is_published,
           max(CASE WHEN http_status IS NULL THEN 'no_response'
                    WHEN http_status <> 200 THEN 'http_error'
                    ELSE 'bad_body' END) FILTER (page = bad_page) AS reason,
           coalesce(sum(record_count) FILTER (is_counted), 0)::BIGINT AS record_count,
           count(*) FILTER (page > end_page) AS ignored_pages
    FROM judged_pages GROUP BY ALL)
SELECT run_date, attempt,
       CASE WHEN bad_page IS NOT NULL THEN 'failed' WHEN record_count = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       end_page, bad_page, reason, record_count, ignored_pages, is_published
FROM fetches
"""

PAGE_RECORD_COUNTS = f"""
WITH {PAGES_CTE}
SELECT run_date, attempt, page, record_count, record_count < 200 AS is_short,
       sum(record_count) OVER so_far::BIGINT AS records_so_far
FROM checked_pages
WINDOW so_far AS (PARTITION BY run_date, attempt ORDER BY page)
QUALIFY min(coalesce(record_count, 0)) OVER so_far > 0
"""

PAGE_OVERLAP = f"""
WITH {PAGES_CTE}
SELECT run_date, attempt, record_json ->> '$.id' AS id, count(DISTINCT page) AS page_count,
       count(*) AS record_count, min(page) AS first_page, max(page) AS last_page
FROM page_records WHERE id <> '' GROUP BY 1, 2, 3 HAVING page_count >= 2
"""

SCHEMA_DRIFT = f"""
WITH {LINE_RECORDS_CTE},
members AS (
    SELECT line_id, snapshot_date, unnest(json_keys(record_json)) AS key_name,
           unnest(json_type(record_json, '$.*')) AS kind,
           generate_subscripts(json_keys(record_json), 1) AS place
    FROM objects
    UNION ALL
    SELECT line_id, snapshot_date, unnest({list(RECORD_FIELDS)}), 'ABSENT', 0 FROM objects),
kinds AS (
    SELECT snapshot_date, key_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS value_kind
    FROM members QUALIFY place = max(place) OVER (PARTITION BY line_id, key_name))
SELECT snapshot_date, key_name, value_kind, count(*) AS line_count,
       key_name IN {RECORD_FIELDS} AS is_known,
       snapshot_date = min(snapshot_date) OVER (PARTITION BY key_name, value_kind) AS is_new
FROM kinds GROUP BY snapshot_date, key_name, value_kind
"""

LAYER_RECONCILIATION = f"""
WITH records AS (
    SELECT *, count(*) AS copies,
           CASE WHEN name IS NULL THEN 'name' WHEN brewery_type IS NULL THEN 'type'
                WHEN country IS NULL THEN 'country' ELSE 'nothing' END AS lacks
    FROM brewery_snapshots GROUP BY ALL)
SELECT snapshot_date, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (lacks = 'name') AS no_name, count(*) FILTER (lacks = 'type') AS no_type,
       count(*) FILTER (lacks = 'country') AS no_country,
       count(*) FILTER (lacks = 'nothing') AS silver_rows,
       count(DISTINCT country) FILTER (lacks = 'nothing') AS country_count,
       count(DISTINCT ({GROUP})) FILTER (lacks = 'nothing') AS gold_groups
FROM records GROUP BY ALL
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT snapshot_date, unnest({list(RECORD_FIELDS)}) AS field_name, unnest([{FIELDS}]) AS value
    FROM brewery_snapshots)
SELECT snapshot_date, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY snapshot_date, field_name, value) AS frequency
      FROM cells)
GROUP BY ALL
"""

CLEANING_AUDIT = f"""
WITH {ACCEPTED_CTE},
edits AS (
    SELECT snapshot_date, id, unnest(['phone', 'postal_code', 'website_url']) AS field_name,
           unnest(raw) AS raw_value, unnest([phone, postal_code, website_url]) AS clean_value
    FROM (SELECT {CLEANED_COLUMNS} FROM (SELECT *, [phone, postal_code, website_url] AS raw FROM accepted)))
SELECT * FROM edits WHERE raw_value IS DISTINCT FROM clean_value
"""

GOLD_OVERCOUNT = f"""
SELECT {GROUP}, count(*) AS brewery_count, count(DISTINCT ({FIELDS})) AS distinct_rows,
       count(DISTINCT nullif(id, ''))
           + count(DISTINCT ({FIELDS})) FILTER (coalesce(id, '') = '') AS listing_count
FROM silver_store GROUP BY {GROUP} HAVING brewery_count > listing_count
"""

_VARYING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in RECORD_FIELDS
)

ID_CONFLICTS = f"""
SELECT snapshot_date, id, count(*) AS row_count, count(DISTINCT raw) AS raw_variants,
       count(DISTINCT [{FIELDS}]) AS clean_variants,
       concat_ws(',', {_VARYING_FIELDS}) AS differing_fields
FROM (SELECT {CLEANED_COLUMNS} FROM (SELECT *, [{FIELDS}] AS raw FROM brewery_snapshots WHERE id <> ''))
GROUP BY snapshot_date, id HAVING raw_variants >= 2
"""

DISTINCT_COUNTRIES = """
SELECT DISTINCT snapshot_date, country, country IS NOT NULL AS is_written
FROM brewery_snapshots WHERE name IS NOT NULL AND brewery_type IS NOT NULL
"""

_ROWS_OF_DATE_PAIRS = f"""{ACCEPTED_CTE}, {DATES_CTE},
paired AS (
    SELECT dates.snapshot_date, previous_date, {GROUP},
           accepted.snapshot_date = dates.snapshot_date AS is_current
    FROM dates JOIN accepted ON accepted.snapshot_date IN (dates.snapshot_date, previous_date)
    WHERE previous_date IS NOT NULL)"""

VOLUME_ALERTS = f"""
WITH {_ROWS_OF_DATE_PAIRS},
volumes AS (
    SELECT snapshot_date, country, previous_date, count(*) FILTER (NOT is_current) AS previous_rows,
           count(*) FILTER (is_current) AS current_rows
    FROM paired GROUP BY ALL)
SELECT *, CASE WHEN previous_rows = 0 THEN 'appeared' WHEN current_rows = 0 THEN 'vanished'
               WHEN current_rows < 0.8 * previous_rows THEN 'drop'
               WHEN current_rows > 1.25 * previous_rows THEN 'surge' END AS alert
FROM volumes WHERE alert IS NOT NULL
"""

GOLD_COUNT_CHANGES = f"""
WITH {_ROWS_OF_DATE_PAIRS},
counts AS (
    SELECT snapshot_date, {GROUP}, previous_date,
           count(*) FILTER (NOT is_current) AS previous_count,
           count(*) FILTER (is_current) AS brewery_count
    FROM paired GROUP BY ALL)
SELECT *, brewery_count - previous_count AS count_change FROM counts WHERE count_change <> 0
"""

STALE_COUNTRIES = f"""
WITH {ACCEPTED_CTE},
loads AS (
    SELECT country, snapshot_date AS last_loaded, count(*) AS stale_rows FROM accepted GROUP BY ALL
    UNION ALL
    SELECT country, NULL, count(*) FROM silver_store GROUP BY country)
SELECT country, last_loaded,
       ((SELECT max(snapshot_date) FROM brewery_snapshots) - last_loaded)::INTEGER AS days_stale,
       stale_rows
FROM loads
QUALIFY row_number() OVER (PARTITION BY country ORDER BY last_loaded DESC NULLS LAST) = 1
    AND days_stale IS DISTINCT FROM 0
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in RECORD_FIELDS
)

SNAPSHOT_DIFF = f"""
WITH {DATES_CTE}, {DAILY_LISTINGS_CTE},
earlier AS (
    SELECT next_date AS snapshot_date, {FIELDS}
    FROM daily_listings JOIN dates USING (snapshot_date)),
compared AS (
    SELECT snapshot_date, id, concat_ws(',', {_CHANGED_FIELDS}) AS differing,
           CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind
    FROM earlier FULL JOIN daily_listings later USING (snapshot_date, id))
SELECT snapshot_date, id, previous_date, change_kind,
       CASE WHEN change_kind = 'changed' THEN differing END AS changed_fields
FROM compared JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND differing <> ''
"""

TYPE_TRANSITIONS = """
WITH sightings AS (
    SELECT snapshot_date, min(brewery_type) AS to_type,
           lag(min(brewery_type)) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
    FROM brewery_snapshots WHERE id <> '' AND brewery_type IS NOT NULL GROUP BY id, snapshot_date)
SELECT snapshot_date, from_type, to_type, count(*) AS id_count
FROM sightings WHERE from_type <> to_type GROUP BY ALL
"""

SNAPSHOT_FRESHNESS = f"""
WITH {DATES_CTE},
expected AS (
    SELECT snapshot_date, id, is_delete, [{FIELDS}] AS content
    FROM dates JOIN brewery_changes ON changed_at < snapshot_date::TIMESTAMP
    WHERE id <> ''
    QUALIFY row_number()
        OVER (PARTITION BY snapshot_date, id ORDER BY changed_at DESC, change_id DESC) = 1),
verdicts AS (
    SELECT snapshot_date,
           CASE WHEN is_delete THEN if(count(found) > 0, 'lingering', 'gone')
                WHEN bool_or(found IS NOT DISTINCT FROM content) THEN 'current'
                WHEN count(found) > 0 THEN 'differs' ELSE 'missing' END AS verdict
    FROM expected
    LEFT JOIN (SELECT snapshot_date, id, [{FIELDS}] AS found FROM brewery_snapshots)
        USING (snapshot_date, id)
    GROUP BY snapshot_date, id, is_delete)
SELECT snapshot_date, verdict, count(*) AS id_count FROM verdicts GROUP BY ALL
"""
