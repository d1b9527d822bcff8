-- Uses: series_days
WITH cells AS (
    SELECT *, date_trunc('month', usage_day)::DATE AS month_start,
           unnest(['region', 'geography', 'service_type', 'total']) AS grain,
           unnest([region, geography, service_type, NULL]) AS member
    FROM series_days
    LEFT JOIN region_directory USING (region)
    WHERE demand_units IS NOT NULL AND capacity_allocated IS NOT NULL
)
SELECT month_start, grain, member, count(*) AS n_series_days, sum(demand_units) AS total_demand,
       sum(capacity_allocated) AS total_capacity, sum(cost_usd) AS total_cost,
       if(total_capacity > 1e-6, total_demand / total_capacity, NULL) AS utilization
FROM cells
GROUP BY month_start, grain, member
