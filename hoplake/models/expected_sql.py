"""DuckDB reference query for the forecast. The other models are tested on accuracy instead."""

from hoplake.sql_parts import ACCEPTED_CTE

COUNT_FORECAST = f"""
WITH {ACCEPTED_CTE},
observations AS (
    SELECT country, snapshot_date - (SELECT max(snapshot_date) FROM brewery_snapshots) AS x,
           count(*) AS y
    FROM accepted GROUP BY country, snapshot_date),
trends AS (
    SELECT country, median((later.y - earlier.y) / (later.x - earlier.x)) AS daily_growth
    FROM observations earlier JOIN observations later USING (country)
    WHERE later.x > earlier.x GROUP BY country)
SELECT country, count(*) AS date_count, daily_growth,
       greatest(median(y + daily_growth * (30 - x)), 0) AS forecast_count
FROM observations JOIN trends USING (country) GROUP BY country, daily_growth
"""
