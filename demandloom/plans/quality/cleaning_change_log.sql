-- Uses: typed_lines, grouped_lines, cleaning_steps
SELECT line_id, 'drop_bad_date' AS rule_name, NULL::DOUBLE AS old_value, NULL::DOUBLE AS new_value
FROM typed_lines WHERE date IS NULL
UNION ALL SELECT line_id, 'drop_duplicate', NULL, NULL
FROM grouped_lines WHERE line_id <> kept_line_id
UNION ALL SELECT line_id, 'fill_demand', NULL, filled_demand
FROM cleaning_steps WHERE demand_units IS NULL AND filled_demand IS NOT NULL
UNION ALL SELECT line_id, 'erase_demand', demand_units, NULL
FROM cleaning_steps WHERE demand_units IS NOT NULL AND filled_demand IS NULL
UNION ALL SELECT line_id, 'fill_capacity', NULL, filled_capacity
FROM cleaning_steps WHERE capacity_allocated IS NULL AND filled_capacity IS NOT NULL
UNION ALL SELECT line_id, 'fill_cost', NULL, filled_cost
FROM cleaning_steps WHERE cost_usd IS NULL AND filled_cost IS NOT NULL
UNION ALL SELECT line_id, 'replace_availability', availability, repaired_availability
FROM cleaning_steps WHERE availability > 100
UNION ALL SELECT line_id, 'clip_availability', availability, repaired_availability
FROM cleaning_steps WHERE availability < 99
UNION ALL SELECT line_id, 'cap_demand', filled_demand, capped_demand
FROM cleaning_steps WHERE abs(filled_demand - capped_demand) > 1e-6
UNION ALL SELECT line_id, 'cap_capacity', filled_capacity, capped_capacity
FROM cleaning_steps WHERE abs(filled_capacity - capped_capacity) > 1e-6
