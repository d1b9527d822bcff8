-- Uses: series_lines
SELECT region, service_type, usage_day, count(*) AS n_lines,
       count(DISTINCT (demand_units, capacity_allocated, cost_usd, availability,
                       market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index)
       ) AS n_versions,
       max(line_id) AS last_line_id,
       first(demand_units ORDER BY line_id) AS first_demand,
       last(demand_units ORDER BY line_id) AS last_demand,
       min(demand_units) AS min_demand, max(demand_units) AS max_demand
FROM series_lines
GROUP BY region, service_type, usage_day
HAVING n_versions > 1
