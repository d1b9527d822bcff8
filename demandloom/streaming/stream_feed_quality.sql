-- Uses: typed_lines
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (date IS NULL) AS n_bad_date,
       count(*) FILTER (region IS NULL OR service_type IS NULL) AS n_missing_key,
       count(*) FILTER (demand_units IS NULL) AS n_null_demand,
       count(*) FILTER (availability < 99 OR availability > 100) AS n_bad_availability,
       count(*) FILTER (received_at > date + INTERVAL 48 HOUR) AS n_late
FROM typed_lines
GROUP BY hour_start
