-- Uses: series_days
WITH observed AS (
    SELECT region, service_type, usage_day AS day, demand_units
    FROM series_days WHERE demand_units IS NOT NULL
), capacities AS (
    SELECT region, service_type, usage_day AS day, capacity_allocated
    FROM series_days WHERE capacity_allocated IS NOT NULL
), grid AS (
    SELECT region, service_type,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM observed
    GROUP BY region, service_type
)
SELECT g.region, g.service_type, g.day AS usage_day,
       if(b.day = g.day, b.demand_units,
          b.demand_units + (a.demand_units - b.demand_units) * (g.day - b.day) / (a.day - b.day)
       ) AS demand_units,
       c.capacity_allocated, b.day <> g.day AS is_filled
FROM grid g
ASOF JOIN observed b ON b.region = g.region AND b.service_type = g.service_type AND g.day >= b.day
ASOF JOIN observed a ON a.region = g.region AND a.service_type = g.service_type AND g.day <= a.day
ASOF LEFT JOIN capacities c
  ON c.region = g.region AND c.service_type = g.service_type AND g.day >= c.day
