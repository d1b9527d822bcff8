-- The typed feed lines that have both keys and a valid date.
-- Uses: typed_lines
SELECT *, date::DATE AS usage_day
FROM typed_lines
WHERE region IS NOT NULL AND service_type IS NOT NULL AND date IS NOT NULL
