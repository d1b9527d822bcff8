-- Every pair that similar_series searches for.
-- Uses: series_days
WITH moves AS (
    SELECT d.region, d.service_type, d.usage_day, sign(d.demand_units - e.demand_units) AS move,
           count(*) OVER (PARTITION BY d.region, d.service_type) AS n_moves
    FROM series_days d
    JOIN series_days e
      ON e.region = d.region AND e.service_type = d.service_type AND e.usage_day = d.usage_day - 7
    WHERE d.demand_units <> e.demand_units
    QUALIFY n_moves >= 28
)
SELECT a.region AS region_a, a.service_type AS service_type_a,
       b.region AS region_b, b.service_type AS service_type_b,
       sum(a.move * b.move) / sqrt(max(a.n_moves) * max(b.n_moves)) AS similarity
FROM moves a
JOIN moves b USING (usage_day)
WHERE a.region < b.region OR (a.region = b.region AND a.service_type < b.service_type)
GROUP BY a.region, a.service_type, b.region, b.service_type
HAVING similarity >= 0.5
