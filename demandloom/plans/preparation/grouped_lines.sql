-- The dated feed lines, each with the first id and the size of its group of equal lines.
-- Uses: typed_lines
SELECT *, min(line_id) OVER equal AS kept_line_id, count(*) OVER equal AS group_size
FROM typed_lines
WHERE date IS NOT NULL
WINDOW equal AS (
    PARTITION BY date, region, service_type, demand_units, capacity_allocated, cost_usd,
                 availability, market_demand_index, gdp_growth, customer_growth_rate,
                 industry_mix_index, compared_junk
)
