-- Uses: series_days, fill_cost_from_rates
WITH priced AS (
    SELECT d.*, demand_units * unit_price AS listed
    FROM series_days d
    JOIN fill_cost_from_rates USING (record_id)
    WHERE rate_id IS NOT NULL AND demand_units IS NOT NULL AND d.cost_usd IS NOT NULL
)
SELECT region, service_type, date_trunc('month', usage_day)::DATE AS month_start,
       count(*) AS n_days,
       count(*) FILTER (cost_usd - listed > 0.1e0 * abs(listed)) AS n_overbilled,
       count(*) FILTER (listed - cost_usd > 0.1e0 * abs(listed)) AS n_underbilled,
       sum(cost_usd) AS recorded_cost, sum(listed) AS listed_cost
FROM priced
GROUP BY region, service_type, month_start
