-- Uses: series_days
WITH days AS (
    SELECT *, CASE WHEN availability > 100 THEN 99.99e0 WHEN availability < 99 THEN 99e0
                   ELSE availability END AS repaired
    FROM series_days
    WHERE availability IS NOT NULL
)
SELECT region, service_type, date_trunc('month', usage_day)::DATE AS month_start,
       count(*)::INT AS n_days, (count(*) FILTER (repaired <> availability))::INT AS n_repaired,
       (count(*) FILTER (repaired < 99.9e0))::INT AS n_below_target,
       avg(availability) AS raw_mean, avg(repaired) AS repaired_mean,
       sum(repaired * demand_units) FILTER (demand_units > 0)
           / sum(demand_units) FILTER (demand_units > 0) AS weighted_mean
FROM days
GROUP BY region, service_type, month_start
