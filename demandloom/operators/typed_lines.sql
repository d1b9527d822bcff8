-- Feed lines with typed fields, and the junk that tells otherwise equal lines apart.
-- Uses: feed_cells
SELECT line_id, received_at, max(as_date) AS date,
       max(given) FILTER (column_name = 'region') AS region,
       max(given) FILTER (column_name = 'service_type') AS service_type,
       max(as_number) FILTER (column_name = 'demand_units') AS demand_units,
       max(as_number) FILTER (column_name = 'capacity_allocated') AS capacity_allocated,
       max(as_number) FILTER (column_name = 'cost_usd') AS cost_usd,
       max(as_number) FILTER (column_name = 'availability') AS availability,
       max(as_number) FILTER (column_name = 'market_demand_index') AS market_demand_index,
       max(as_number) FILTER (column_name = 'gdp_growth') AS gdp_growth,
       max(as_number) FILTER (column_name = 'customer_growth_rate') AS customer_growth_rate,
       max(as_number) FILTER (column_name = 'industry_mix_index') AS industry_mix_index,
       count(junk)::INT AS n_junk,
       bool_or(column_name = 'cost_usd' AND junk IS NOT NULL) AS has_junk_cost,
       list(junk ORDER BY column_name) FILTER (
           column_name NOT IN ('date', 'demand_units', 'capacity_allocated', 'availability')
       ) AS compared_junk
FROM feed_cells
GROUP BY line_id, received_at
