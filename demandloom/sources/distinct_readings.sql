-- Each meter reading once, with non-finite numbers as nulls.
SELECT DISTINCT reading_id, read_at, received_at, region, service_type,
       CASE WHEN isfinite(demand_units) THEN demand_units END AS demand_units,
       CASE WHEN isfinite(capacity_allocated) THEN capacity_allocated END AS capacity_allocated
FROM usage_readings
