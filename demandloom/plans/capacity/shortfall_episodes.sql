-- Uses: series_days
WITH short AS (
    SELECT *, usage_day - row_number() OVER (
        PARTITION BY region, service_type ORDER BY usage_day
    )::INT AS episode
    FROM series_days
    WHERE demand_units > capacity_allocated
)
SELECT region, service_type, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(*)::INT AS n_days, sum(demand_units - capacity_allocated) AS total_shortfall,
       max(demand_units - capacity_allocated) AS peak_shortfall,
       min(availability) AS min_availability
FROM short
GROUP BY region, service_type, episode
