-- Uses: featurize_demand
WITH scored AS (
    SELECT region, service_type, demand_units, lag_1, lag_7,
           lag(rolling_mean_7) OVER (PARTITION BY region, service_type ORDER BY date, line_id)
               AS prior_mean_7
    FROM featurize_demand
    QUALIFY split = 'test' AND is_complete
)
SELECT region, service_type, method, count(*) AS n_rows, avg(abs(demand_units - predicted)) AS mae,
       sqrt(avg((demand_units - predicted) ^ 2)) AS rmse,
       sum(abs(demand_units - predicted)) / nullif(sum(abs(demand_units)), 0) AS wape
FROM scored UNPIVOT INCLUDE NULLS (predicted FOR method IN (lag_1, lag_7, prior_mean_7))
GROUP BY region, service_type, method
