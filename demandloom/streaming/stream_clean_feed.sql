-- Uses: grouped_lines, finite_history
WITH medians AS (
    SELECT region, service_type, median(demand_units) AS usual FROM finite_history GROUP BY ALL
), filled AS (
    SELECT *,
           if(region IS NULL OR service_type IS NULL, NULL, coalesce(demand_units, usual))
               AS demand,
           coalesce(capacity_allocated, 1.25e0 * demand) AS capacity,
           (SELECT quantile_cont(h.demand_units, [0.25, 0.75]) FROM finite_history h) AS d,
           (SELECT quantile_cont(h.capacity_allocated, [0.25, 0.75]) FROM finite_history h) AS c
    FROM grouped_lines
    LEFT JOIN medians USING (region, service_type)
    WHERE line_id = kept_line_id
)
SELECT date, region, service_type,
       CASE WHEN demand IS NOT NULL THEN least(
           greatest(demand, d[1] - 1.5e0 * (d[2] - d[1])), d[2] + 1.5e0 * (d[2] - d[1])
       ) END AS demand_units,
       CASE WHEN capacity IS NOT NULL THEN least(
           greatest(capacity, c[1] - 1.5e0 * (c[2] - c[1])), c[2] + 1.5e0 * (c[2] - c[1])
       ) END AS capacity_allocated,
       CASE WHEN NOT has_junk_cost
            THEN coalesce(cost_usd, demand * if(service_type = 'Compute', 0.085e0, 0.022e0))
       END AS cost_usd,
       CASE WHEN availability > 100 THEN 99.99e0 WHEN availability < 99 THEN 99e0
            ELSE availability END AS availability,
       market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
FROM filled
