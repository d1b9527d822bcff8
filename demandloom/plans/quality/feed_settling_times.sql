-- Uses: series_lines
WITH news AS (
    SELECT *, epoch_us(received_at - (date + INTERVAL 1 DAY)) / 3600e6 AS delay
    FROM series_lines
    QUALIFY received_at = min(received_at) OVER (
        PARTITION BY region, service_type, date, demand_units, capacity_allocated, cost_usd,
                     availability, market_demand_index, gdp_growth, customer_growth_rate,
                     industry_mix_index
    )
), milestones AS (
    SELECT service_type, unnest(['first_report', 'last_change']) AS milestone,
           unnest([min(delay), max(delay)]) AS hours
    FROM news
    GROUP BY region, service_type, date
)
SELECT service_type, milestone, count(*) AS n_series_days, median(hours) AS p50_hours,
       quantile_cont(hours, 0.95) AS p95_hours, quantile_cont(hours, 0.99) AS p99_hours,
       max(hours) AS max_hours
FROM milestones
GROUP BY service_type, milestone
