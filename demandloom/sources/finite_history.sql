-- The history with non-finite numbers as nulls.
SELECT record_id, date, region, service_type,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (record_id, date, region, service_type)))
            THEN COLUMNS(* EXCLUDE (record_id, date, region, service_type)) END
FROM demand_history
