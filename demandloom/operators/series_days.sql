-- The last record of each series and day.
-- Uses: finite_history
SELECT *, date::DATE AS usage_day
FROM finite_history
WHERE region IS NOT NULL AND service_type IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY region, service_type, date::DATE)
