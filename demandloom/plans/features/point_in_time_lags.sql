-- Uses: series_lines
WITH pairs AS (
    SELECT d.region, d.service_type, d.usage_day, l.line_id, l.demand_units,
           d.usage_day - l.usage_day AS age,
           l.received_at <= d.usage_day + INTERVAL 12 HOUR AS known
    FROM (SELECT DISTINCT region, service_type, usage_day FROM series_lines) d
    JOIN series_lines l USING (region, service_type)
    WHERE age IN (0, 1, 7)
)
SELECT region, service_type, usage_day,
       arg_max_null(demand_units, line_id) FILTER (age = 1 AND known) AS lag_1_known,
       arg_max_null(demand_units, line_id) FILTER (age = 7 AND known) AS lag_7_known,
       arg_max_null(demand_units, line_id) FILTER (age = 1) AS lag_1_final,
       arg_max_null(demand_units, line_id) FILTER (age = 7) AS lag_7_final
FROM pairs
GROUP BY region, service_type, usage_day
