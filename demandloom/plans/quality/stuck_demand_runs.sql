-- Uses: series_days
WITH marked AS (
    SELECT *, (lag(usage_day) OVER series = usage_day - 1
               AND lag(demand_units) OVER series = demand_units) IS NOT TRUE AS starts_run
    FROM series_days
    WINDOW series AS (PARTITION BY region, service_type ORDER BY usage_day)
), numbered AS (
    SELECT *,
           sum(starts_run::INT) OVER (PARTITION BY region, service_type ORDER BY usage_day) AS run
    FROM marked
)
SELECT region, service_type, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(*)::INT AS n_days, min(demand_units) AS demand_units
FROM numbered
GROUP BY region, service_type, run
HAVING n_days >= 3
