-- Uses: series_days
WITH regions AS (
    SELECT *, greatest(capacity_allocated - demand_units, 0) AS spare
    FROM series_days JOIN region_directory USING (region)
    WHERE demand_units >= 0 AND capacity_allocated >= 0 AND geography IS NOT NULL
), members AS (
    SELECT 'region' AS grain, region AS member, geography AS pool, service_type, usage_day,
           demand_units, spare
    FROM regions
    UNION ALL
    SELECT 'geography', geography, '', service_type, usage_day, sum(demand_units), sum(spare)
    FROM regions GROUP BY ALL
), margins AS (
    SELECT *, coalesce(sum(spare) OVER others, 0) - demand_units AS margin
    FROM members
    WINDOW others AS (PARTITION BY grain, pool, service_type, usage_day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT grain, member, service_type, date_trunc('month', usage_day)::DATE AS month_start,
       count(*)::INT AS n_days, (count(*) FILTER (margin < -1e-6))::INT AS n_uncovered,
       sum(if(margin < -1e-6, -margin, 0)) AS unserved_units, min(margin) AS worst_margin
FROM margins
GROUP BY ALL
