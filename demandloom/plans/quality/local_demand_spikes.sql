-- Uses: series_days
WITH windows AS (
    SELECT d.region, d.service_type, d.usage_day, d.demand_units, count(*)::INT AS n_window,
           quantile_cont(near.demand_units, 0.25) AS q1,
           quantile_cont(near.demand_units, 0.75) AS q3
    FROM series_days d
    JOIN series_days near USING (region, service_type)
    WHERE abs(near.usage_day - d.usage_day) <= 14 AND near.demand_units IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (q1, q3),
       q1 - 1.5e0 * (q3 - q1) AS lower_fence, q3 + 1.5e0 * (q3 - q1) AS upper_fence,
       if(demand_units > upper_fence, 'high', 'low') AS direction
FROM windows
WHERE n_window >= 15 AND demand_units NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
