-- The readings of a series that were received within 48 hours.
-- Uses: distinct_readings
SELECT *
FROM distinct_readings
WHERE region IS NOT NULL AND service_type IS NOT NULL AND received_at <= read_at + INTERVAL 48 HOUR
