"""Expected results of this package's queries, expressed as DuckDB SQL over the input tables."""

from hoplake.sql_parts import FIELDS, GOLD_COUNTS, LINE_RECORDS_CTE

_ALL_OF_SILVER = "SELECT * FROM silver_store"

JSON_SNAPSHOT_SINK = r"""
SELECT snapshot_date, regexp_replace(record_json, '[\r\n]', chr(9), 'g') AS record_json
FROM bronze_lines
"""

JSON_SNAPSHOT_SCAN = f"""
WITH {LINE_RECORDS_CTE}
SELECT snapshot_date, {FIELDS} FROM line_records
WHERE snapshot_date = (SELECT max(snapshot_date) FROM sound_dates)
"""

REPARTITION_BY_KEY = _ALL_OF_SILVER

PARTITIONED_PARQUET_SINK = _ALL_OF_SILVER

PARQUET_DATASET_SCAN = _ALL_OF_SILVER

SORTED_PARQUET_SINK = GOLD_COUNTS

COUNTRY_SLICE = """
SELECT * FROM silver_store
WHERE country = (
    SELECT country FROM silver_store GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
"""

UNION_BY_NAME = f"""
SELECT {FIELDS}, county
FROM (SELECT * FROM silver_store UNION ALL BY NAME SELECT * FROM silver_legacy)
"""
