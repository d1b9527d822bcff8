-- Uses: finite_history, apply_corrections
WITH versions AS (
    SELECT 'before' AS version, * FROM finite_history
    UNION ALL BY NAME SELECT 'after' AS version, * FROM apply_corrections
), keyed AS (
    SELECT *, if(region IS NULL OR service_type IS NULL, NULL, demand_units) AS in_series
    FROM versions
), features AS (
    SELECT version, record_id, date, region, service_type, demand_units,
           lag(in_series, 1) OVER series AS lag_1, lag(in_series, 7) OVER series AS lag_7,
           if(count(in_series) OVER seven = 7, avg(in_series) OVER seven, NULL) AS rolling_mean_7
    FROM keyed
    WINDOW series AS (PARTITION BY version, region, service_type ORDER BY date, record_id),
           seven AS (series ROWS 6 PRECEDING)
)
SELECT record_id,
       CASE WHEN b.version IS NULL THEN 'insert' WHEN a.version IS NULL THEN 'delete'
            ELSE 'update' END AS effect,
       a.date, a.region, a.service_type, a.demand_units, a.lag_1, a.lag_7, a.rolling_mean_7
FROM (FROM features WHERE version = 'before') b
FULL JOIN (FROM features WHERE version = 'after') a USING (record_id)
WHERE a.date IS DISTINCT FROM b.date
   OR a.region IS DISTINCT FROM b.region
   OR a.service_type IS DISTINCT FROM b.service_type
   OR coalesce(abs(a.demand_units - b.demand_units) > 1e-6,
               a.demand_units IS DISTINCT FROM b.demand_units)
   OR coalesce(abs(a.lag_1 - b.lag_1) > 1e-6, a.lag_1 IS DISTINCT FROM b.lag_1)
   OR coalesce(abs(a.lag_7 - b.lag_7) > 1e-6, a.lag_7 IS DISTINCT FROM b.lag_7)
   OR coalesce(abs(a.rolling_mean_7 - b.rolling_mean_7) > 1e-6,
               a.rolling_mean_7 IS DISTINCT FROM b.rolling_mean_7)
