-- The exact numbers that approx_active_series estimates.
-- Uses: series_lines
WITH days AS (
    SELECT usage_day, count(*) AS n_lines FROM series_lines GROUP BY usage_day
), reports AS (
    SELECT DISTINCT usage_day AS reported_on, (region, service_type) AS series FROM series_lines
)
SELECT usage_day, n_lines, count(*) FILTER (reported_on = usage_day) AS series_1d,
       count(DISTINCT series) AS series_28d
FROM days
JOIN reports ON reported_on BETWEEN usage_day - 27 AND usage_day
GROUP BY usage_day, n_lines
