-- Uses: series_days
WITH wanted AS (
    SELECT region, service_type, usage_day, demand_units, unnest(range(1, 29))::INT AS lag_days
    FROM series_days
), pairs AS (
    SELECT w.region, w.service_type, lag_days, e.demand_units AS x,
           if(x IS NULL, NULL, w.demand_units) AS y
    FROM wanted w
    LEFT JOIN series_days e
      ON e.region = w.region AND e.service_type = w.service_type
     AND e.usage_day = if(w.demand_units IS NULL, NULL, w.usage_day - lag_days)
)
SELECT region, service_type, lag_days, count(x)::INT AS n_pairs,
       if(n_pairs >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY region, service_type, lag_days
