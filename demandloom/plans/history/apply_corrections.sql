WITH winners AS (
    SELECT *
    FROM demand_corrections
    WHERE change_type = 'delete' OR (change_type = 'upsert' AND date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY issued_at DESC, change_id DESC) = 1
), remaining AS (
    SELECT * FROM demand_history ANTI JOIN winners USING (record_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issued_at, change_type) FROM winners WHERE change_type = 'upsert'
)
SELECT record_id, date, region, service_type,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (record_id, date, region, service_type, change_id)))
            THEN COLUMNS(* EXCLUDE (record_id, date, region, service_type, change_id)) END,
       change_id
FROM remaining
