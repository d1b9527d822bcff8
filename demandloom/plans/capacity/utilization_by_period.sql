-- All the values whose percentiles approx_utilization_percentiles estimates.
-- Uses: distinct_readings
WITH located AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain
    FROM distinct_readings
    JOIN region_directory USING (region)
    WHERE COLUMNS(['geography', 'read_at', 'demand_units']) IS NOT NULL AND capacity_allocated > 0
)
SELECT geography, grain, date_trunc(grain, read_at)::DATE AS period_start,
       list(demand_units / capacity_allocated) AS utilizations
FROM located
GROUP BY geography, grain, period_start
