-- Uses: distinct_readings, series_lines
WITH metered AS (
    SELECT region, service_type, read_at::DATE AS usage_day, count(*) AS n_readings,
           avg(demand_units) AS metered_demand
    FROM distinct_readings
    WHERE COLUMNS(['region', 'service_type', 'read_at', 'demand_units']) IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT region, service_type, usage_day, arg_max_null(demand_units, line_id) AS reported_demand
    FROM series_lines
    GROUP BY ALL
)
SELECT *, CASE WHEN reported_demand IS NULL THEN 'unreported'
               WHEN abs(reported_demand - metered_demand) > abs(metered_demand) / 10 THEN 'mismatch'
               ELSE 'match' END AS status
FROM metered
LEFT JOIN reported USING (region, service_type, usage_day)
