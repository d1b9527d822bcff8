-- Uses: grouped_lines, feed_cells
WITH texts AS (
    SELECT line_id, list(raw_value ORDER BY column_name) AS fields FROM feed_cells GROUP BY line_id
)
SELECT g.line_id, kept_line_id, group_size, own.fields IS NOT DISTINCT FROM kept.fields AS same_text
FROM grouped_lines g
JOIN texts own ON own.line_id = g.line_id
JOIN texts kept ON kept.line_id = kept_line_id
WHERE g.line_id <> kept_line_id
