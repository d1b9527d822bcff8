-- Uses: typed_lines, cleaning_steps
SELECT t.region, t.service_type, count(*) AS n_lines,
       count(*) FILTER (t.date IS NULL) AS n_bad_date,
       count(*) FILTER (t.date IS NOT NULL AND s.line_id IS NULL) AS n_duplicate,
       count(s.line_id) AS n_kept,
       count(filled_demand) FILTER (s.demand_units IS NULL) AS n_filled,
       count(*) FILTER (abs(filled_demand - capped_demand) > 1e-6) AS n_capped,
       sum(s.demand_units) AS demand_before, sum(capped_demand) AS demand_after
FROM typed_lines t
LEFT JOIN cleaning_steps s ON s.line_id = t.line_id
GROUP BY t.region, t.service_type
