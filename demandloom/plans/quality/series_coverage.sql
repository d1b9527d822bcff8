WITH placed AS (
    SELECT region, service_type, date::DATE AS usage_day,
           usage_day - dense_rank() OVER (PARTITION BY region, service_type ORDER BY usage_day)::INT
               AS run
    FROM demand_history
    WHERE region IS NOT NULL AND service_type IS NOT NULL
), measured AS (
    SELECT *, count(DISTINCT usage_day) OVER (PARTITION BY region, service_type, run) AS run_length
    FROM placed
)
SELECT region, service_type, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(*) AS n_rows, count(DISTINCT usage_day)::INT AS n_days,
       (last_day - first_day + 1 - n_days)::INT AS n_missing_days,
       max(run_length)::INT AS longest_run,
       (first_day - min(first_day) OVER ())::INT AS days_late,
       (max(last_day) OVER () - last_day)::INT AS days_early
FROM measured
GROUP BY region, service_type
