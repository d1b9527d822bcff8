-- Uses: series_days
WITH series AS (
    SELECT region, service_type, count(*)::INT AS n_days,
           sum(capacity_allocated - demand_units) FILTER (capacity_allocated > demand_units)
               AS idle_units,
           idle_units * if(service_type = 'Compute', 0.085e0, 0.022e0) AS idle_cost
    FROM series_days
    WHERE demand_units >= 0 AND capacity_allocated >= 0
    GROUP BY region, service_type
)
SELECT geography,
       row_number() OVER (
           PARTITION BY geography ORDER BY round(idle_cost, 5) DESC, region, service_type
       )::INT AS idle_rank,
       series.*
FROM series
JOIN region_directory USING (region)
WHERE geography IS NOT NULL AND idle_cost > 0
QUALIFY idle_rank <= 10
