-- Uses: feed_cells
SELECT line_id, column_name,
       CASE WHEN given IS NULL THEN 'missing'
            WHEN junk IS NOT NULL THEN 'junk'
            WHEN column_name = 'availability' AND as_number NOT BETWEEN 99 AND 100
              OR column_name IN ('demand_units', 'capacity_allocated', 'cost_usd') AND as_number < 0
            THEN 'out_of_range' END AS problem,
       raw_value, count(as_date) OVER (PARTITION BY line_id) = 0 AS is_rejected
FROM feed_cells
QUALIFY problem IS NOT NULL
