WITH steps AS (
    SELECT region, service_type,
           epoch_us(date - lag(date) OVER (PARTITION BY region, service_type ORDER BY date))
               AS micros
    FROM demand_history
    WHERE region IS NOT NULL AND service_type IS NOT NULL
)
SELECT region, service_type, (micros + 999999) // 1000000 AS step_seconds, count(*) AS n_steps,
       step_seconds > 86400 AS is_gap
FROM steps
WHERE micros IS NOT NULL
GROUP BY region, service_type, step_seconds
