-- Uses: series_lines
WITH winners AS (
    SELECT *
    FROM series_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY region, service_type, usage_day)
)
SELECT region, service_type, usage_day AS latest_day, line_id, demand_units,
       lag(demand_units, 1) OVER series AS lag_1, lag(demand_units, 7) OVER series AS lag_7,
       if(count(demand_units) OVER seven = 7, avg(demand_units) OVER seven, NULL) AS rolling_mean_7
FROM winners
WINDOW series AS (PARTITION BY region, service_type ORDER BY usage_day),
       seven AS (series ROWS 6 PRECEDING)
QUALIFY lead(usage_day) OVER series IS NULL
