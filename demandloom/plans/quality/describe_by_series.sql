-- Uses: history_numbers
SELECT region, service_type, column_name, count(value) AS n, count(*) - count(value) AS n_null,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM history_numbers
WHERE region IS NOT NULL AND service_type IS NOT NULL
  AND column_name IN ('demand_units', 'capacity_allocated', 'cost_usd', 'availability')
GROUP BY region, service_type, column_name
