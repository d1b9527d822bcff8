-- Uses: series_lines
SELECT region, service_type, usage_day + 1 AS first_missing_day,
       lead(usage_day) OVER (PARTITION BY region, service_type ORDER BY usage_day) - 1
           AS last_missing_day,
       (last_missing_day - usage_day)::INT AS n_missing_days
FROM series_lines
QUALIFY n_missing_days > 0
