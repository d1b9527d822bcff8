-- Uses: timely_readings
WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, read_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM timely_readings
    WHERE demand_units IS NOT NULL AND capacity_allocated > 0
)
SELECT region, service_type, window_start, count(*) AS n_readings,
       sum(demand_units) / sum(capacity_allocated) AS utilization,
       max(demand_units / capacity_allocated) AS peak_utilization
FROM placed
GROUP BY region, service_type, window_start
