-- Uses: finite_history
WITH distinct_records AS (
    SELECT min(record_id) AS record_id, * EXCLUDE (record_id) FROM finite_history GROUP BY ALL
), filled AS (
    SELECT *,
           CASE WHEN region IS NOT NULL AND service_type IS NOT NULL THEN coalesce(
               demand_units, median(demand_units) OVER (PARTITION BY region, service_type)
           ) END AS demand,
           coalesce(capacity_allocated, 1.25e0 * demand) AS capacity
    FROM distinct_records
), with_quartiles AS (
    SELECT *,
           (SELECT quantile_cont(demand, [0.25, 0.75]) FROM filled) AS d,
           (SELECT quantile_cont(capacity, [0.25, 0.75]) FROM filled) AS c
    FROM filled
)
SELECT * EXCLUDE (demand, capacity, d, c) REPLACE (
    CASE WHEN demand IS NOT NULL THEN least(
        greatest(demand, d[1] - 1.5e0 * (d[2] - d[1])), d[2] + 1.5e0 * (d[2] - d[1])
    ) END AS demand_units,
    CASE WHEN capacity IS NOT NULL THEN least(
        greatest(capacity, c[1] - 1.5e0 * (c[2] - c[1])), c[2] + 1.5e0 * (c[2] - c[1])
    ) END AS capacity_allocated,
    coalesce(cost_usd, demand * if(service_type = 'Compute', 0.085e0, 0.022e0)) AS cost_usd,
    CASE WHEN availability > 100 THEN 99.99e0 WHEN availability < 99 THEN 99e0
         ELSE availability END AS availability
)
FROM with_quartiles
