-- Uses: distinct_readings
WITH kept AS (
    SELECT *
    FROM distinct_readings
    WHERE COLUMNS(['region', 'service_type', 'read_at', 'demand_units']) IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY region, service_type, read_at)
), held AS (
    SELECT *, least(lead(read_at) OVER (PARTITION BY region, service_type ORDER BY read_at),
                    read_at + INTERVAL 2 HOUR) AS held_until
    FROM kept
), pieces AS (
    SELECT *, epoch_us(least(held_until, usage_day + INTERVAL 1 DAY))
              - epoch_us(greatest(read_at, usage_day::TIMESTAMP)) AS micros
    FROM (SELECT *, read_at::DATE + unnest([0, 1]) AS usage_day FROM held)
)
SELECT region, service_type, usage_day, count(*) AS n_readings,
       sum(micros) / 1e6 AS covered_seconds,
       sum(demand_units * micros) / sum(micros) AS mean_demand, max(demand_units) AS peak_demand
FROM pieces
WHERE micros > 0
GROUP BY region, service_type, usage_day
