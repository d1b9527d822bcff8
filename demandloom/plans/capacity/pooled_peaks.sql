-- Uses: series_days
WITH days AS (
    SELECT *, date_trunc('month', usage_day)::DATE AS month_start,
           sum(demand_units) OVER (PARTITION BY geography, service_type, usage_day) AS day_total,
           row_number() OVER (
               PARTITION BY region, service_type, month_start ORDER BY demand_units DESC
           ) = 1 AS is_own_peak
    FROM series_days
    JOIN region_directory USING (region)
    WHERE demand_units > 0 AND geography IS NOT NULL
), with_peak AS (
    SELECT *, max(day_total) OVER (PARTITION BY geography, service_type, month_start) AS peak
    FROM days
)
SELECT geography, service_type, month_start, count(DISTINCT region) AS n_regions,
       sum(demand_units) FILTER (is_own_peak) AS sum_of_peaks, max(peak) AS pooled_peak,
       min(usage_day) FILTER (peak - day_total <= 1e-9 * peak) AS peak_day
FROM with_peak
GROUP BY geography, service_type, month_start
