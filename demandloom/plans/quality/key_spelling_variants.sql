-- Uses: feed_cells
WITH spellings AS (
    SELECT column_name, given AS spelling, nfc_normalize(lower(trim(given, ' '))) AS folded,
           count(*) AS n_lines
    FROM feed_cells
    WHERE column_name IN ('region', 'service_type') AND given IS NOT NULL
    GROUP BY column_name, given
)
SELECT *, first_value(spelling) OVER (form ORDER BY n_lines DESC, spelling) AS preferred
FROM spellings
WINDOW form AS (PARTITION BY column_name, folded)
QUALIFY count(*) OVER form > 1
