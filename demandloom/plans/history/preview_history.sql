-- Uses: finite_history
SELECT row_number() OVER (
           ORDER BY region NULLS LAST, service_type NULLS LAST, date, record_id
       )::INT AS sort_position, *
FROM finite_history
QUALIFY sort_position <= 5
