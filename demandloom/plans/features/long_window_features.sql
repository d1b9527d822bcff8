-- Uses: finite_history
WITH keyed AS (
    SELECT *, if(region IS NULL OR service_type IS NULL, NULL, demand_units) AS in_series
    FROM finite_history
)
SELECT record_id, region, service_type, date, demand_units,
       lag(in_series, 14) OVER series AS lag_14, lag(in_series, 28) OVER series AS lag_28,
       if(count(in_series) OVER last_28 = 28, avg(in_series) OVER last_28, NULL) AS rolling_mean_28,
       if(count(in_series) OVER last_91 = 91, avg(in_series) OVER last_91, NULL) AS rolling_mean_91
FROM keyed
WINDOW series AS (PARTITION BY region, service_type ORDER BY date, record_id),
       last_28 AS (series ROWS 27 PRECEDING),
       last_91 AS (series ROWS 90 PRECEDING)
