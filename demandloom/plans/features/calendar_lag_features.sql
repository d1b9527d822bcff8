-- Uses: series_days
WITH pairs AS (
    SELECT d.region, d.service_type, d.usage_day, d.demand_units,
           d.usage_day - earlier.usage_day AS age, earlier.demand_units AS earlier_demand
    FROM series_days d
    JOIN series_days earlier USING (region, service_type)
    WHERE age BETWEEN 0 AND 7 OR age = 364
)
SELECT region, service_type, usage_day, demand_units,
       max(earlier_demand) FILTER (age = 1) AS lag_1d,
       max(earlier_demand) FILTER (age = 7) AS lag_7d,
       max(earlier_demand) FILTER (age = 364) AS lag_364d,
       (count(earlier_demand) FILTER (age < 7))::INT AS n_window,
       avg(earlier_demand) FILTER (age < 7) AS rolling_mean_7d
FROM pairs
GROUP BY region, service_type, usage_day, demand_units
