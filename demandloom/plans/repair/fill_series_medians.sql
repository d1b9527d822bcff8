-- Uses: history_numbers
WITH cells AS (
    SELECT *,
           coalesce(value, CASE WHEN region IS NOT NULL AND service_type IS NOT NULL
               THEN median(value) OVER (PARTITION BY region, service_type, column_name)
               END) AS filled
    FROM history_numbers
    WHERE column_name NOT IN ('capacity_allocated', 'cost_usd', 'availability')
)
SELECT record_id, region, service_type,
       max(filled) FILTER (column_name = 'demand_units') AS demand_units,
       max(filled) FILTER (column_name = 'market_demand_index') AS market_demand_index,
       max(filled) FILTER (column_name = 'gdp_growth') AS gdp_growth,
       max(filled) FILTER (column_name = 'customer_growth_rate') AS customer_growth_rate,
       max(filled) FILTER (column_name = 'industry_mix_index') AS industry_mix_index,
       (count(filled) - count(value))::INT AS n_filled
FROM cells
GROUP BY record_id, region, service_type
