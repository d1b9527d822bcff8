-- Uses: finite_history, missing_tokens
WITH placed AS (
    SELECT record_id,
           row_number() OVER (
               ORDER BY region NULLS LAST, service_type NULLS LAST, date, record_id
           ) AS sort_position,
           * EXCLUDE (record_id)
    FROM finite_history
)
SELECT * REPLACE (
    CASE WHEN region NOT IN (FROM missing_tokens) THEN region END AS region,
    CASE WHEN service_type NOT IN (FROM missing_tokens) THEN service_type END AS service_type
)
FROM placed
