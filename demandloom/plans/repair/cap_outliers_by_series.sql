-- Uses: history_numbers
WITH quartiles AS (
    SELECT region, service_type, column_name,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM history_numbers
    GROUP BY ALL
), cells AS (
    SELECT *, CASE WHEN value IS NOT NULL
        THEN least(greatest(value, q1 - 1.5e0 * (q3 - q1)), q3 + 1.5e0 * (q3 - q1)) END AS capped
    FROM history_numbers
    LEFT JOIN quartiles USING (region, service_type, column_name)
    WHERE column_name IN ('demand_units', 'capacity_allocated')
)
SELECT record_id, region, service_type,
       max(capped) FILTER (column_name = 'demand_units') AS demand_units,
       max(capped) FILTER (column_name = 'capacity_allocated') AS capacity_allocated,
       coalesce(bool_or(abs(capped - value) > 1e-6), false) AS is_capped
FROM cells
GROUP BY record_id, region, service_type
