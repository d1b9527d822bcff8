SELECT region, service_type,
       lag(date) OVER (PARTITION BY region, service_type ORDER BY date) AS last_before,
       date AS first_after, (date::DATE - last_before::DATE - 1)::INT AS n_missing_days
FROM demand_history
WHERE region IS NOT NULL AND service_type IS NOT NULL
QUALIFY date - last_before > INTERVAL 24 HOUR
