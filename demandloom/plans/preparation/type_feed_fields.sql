-- Uses: typed_lines
SELECT * EXCLUDE (received_at, has_junk_cost, compared_junk) FROM typed_lines
