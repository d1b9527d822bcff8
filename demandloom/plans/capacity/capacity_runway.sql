-- Uses: series_days
WITH recent AS (
    SELECT *
    FROM (SELECT *, usage_day - (SELECT max(date)::DATE FROM demand_history) AS t FROM series_days)
    WHERE t > -90
), slopes AS (
    SELECT region, service_type, median((b.demand_units - a.demand_units) / (b.t - a.t)) AS slope
    FROM recent a
    JOIN recent b USING (region, service_type)
    WHERE a.t < b.t
    GROUP BY region, service_type
), lines AS (
    SELECT region, service_type, count(demand_units)::INT AS n_days, slope,
           median(demand_units - slope * t) AS current_level,
           arg_max(capacity_allocated, t) AS capacity_allocated
    FROM recent
    JOIN slopes USING (region, service_type)
    GROUP BY region, service_type, slope
)
SELECT *, CASE WHEN current_level >= capacity_allocated THEN 0
               WHEN slope > 1e-6 THEN (capacity_allocated - current_level) / slope END AS days_left
FROM lines
WHERE n_days >= 14
