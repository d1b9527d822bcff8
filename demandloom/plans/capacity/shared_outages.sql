-- Uses: series_days
WITH judged AS (
    SELECT *, (demand_units > capacity_allocated) IS TRUE AS is_overloaded,
           NOT is_overloaded AND availability < 99.9e0 AS is_down
    FROM series_days LEFT JOIN region_directory USING (region)
    WHERE availability IS NOT NULL
), members AS (
    SELECT 'region' AS grain, region AS member, * FROM judged
    UNION ALL
    SELECT 'geography', geography, * FROM judged WHERE geography IS NOT NULL
)
SELECT grain, member, usage_day,
       count(*) FILTER (NOT is_overloaded) AS n_judged, count(*) FILTER (is_down) AS n_down,
       count(*) FILTER (is_overloaded) AS n_overloaded,
       count(DISTINCT region) FILTER (is_down) AS n_regions,
       avg(greatest(availability, 99)) FILTER (is_down) AS mean_availability
FROM members
GROUP BY grain, member, usage_day
HAVING n_down >= 2 AND 4 * n_down >= n_judged AND (grain = 'region' OR n_regions >= 2)
