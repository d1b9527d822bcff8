-- Uses: series_days, series_lines
WITH candidates AS (
    FROM series_days UNION ALL BY NAME FROM series_lines
), winners AS (
    SELECT region, service_type, usage_day, max(record_id) OVER same_day AS record_id, line_id,
           demand_units, capacity_allocated, cost_usd, availability,
           market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
    FROM candidates
    WINDOW same_day AS (PARTITION BY region, service_type, usage_day)
    QUALIFY row_number() OVER (same_day ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN line_id IS NULL THEN 'kept' WHEN record_id IS NULL THEN 'inserted'
               ELSE 'updated' END AS status
FROM winners
