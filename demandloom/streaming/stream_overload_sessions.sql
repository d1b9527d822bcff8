-- Uses: timely_readings
WITH marked AS (
    SELECT *, read_at - lag(read_at) OVER (PARTITION BY region, service_type ORDER BY read_at)
              > INTERVAL 90 MINUTE AS is_apart
    FROM timely_readings
    WHERE demand_units > capacity_allocated
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY region, service_type ORDER BY read_at)
              AS incident
    FROM marked
)
SELECT region, service_type, min(read_at) AS started_at, max(read_at) AS ended_at,
       count(*) AS n_readings, max(demand_units - capacity_allocated) AS peak_shortfall
FROM numbered
GROUP BY region, service_type, incident
