-- The surviving feed lines with their measures as read, filled and capped.
-- Uses: grouped_lines
WITH with_demand AS (
    SELECT *,
           CASE WHEN region IS NOT NULL AND service_type IS NOT NULL THEN coalesce(
               demand_units, median(demand_units) OVER (PARTITION BY region, service_type)
           ) END AS filled_demand
    FROM grouped_lines
    WHERE line_id = kept_line_id
), filled AS (
    SELECT *,
           coalesce(capacity_allocated, 1.25e0 * filled_demand) AS filled_capacity,
           CASE WHEN NOT has_junk_cost THEN coalesce(
               cost_usd, filled_demand * if(service_type = 'Compute', 0.085e0, 0.022e0)
           ) END AS filled_cost,
           CASE WHEN availability > 100 THEN 99.99e0 WHEN availability < 99 THEN 99e0
                ELSE availability END AS repaired_availability
    FROM with_demand
), with_quartiles AS (
    SELECT *,
           (SELECT quantile_cont(filled_demand, [0.25, 0.75]) FROM filled) AS d,
           (SELECT quantile_cont(filled_capacity, [0.25, 0.75]) FROM filled) AS c
    FROM filled
)
SELECT * EXCLUDE (d, c),
       CASE WHEN filled_demand IS NOT NULL THEN least(
           greatest(filled_demand, d[1] - 1.5e0 * (d[2] - d[1])), d[2] + 1.5e0 * (d[2] - d[1])
       ) END AS capped_demand,
       CASE WHEN filled_capacity IS NOT NULL THEN least(
           greatest(filled_capacity, c[1] - 1.5e0 * (c[2] - c[1])), c[2] + 1.5e0 * (c[2] - c[1])
       ) END AS capped_capacity
FROM with_quartiles
