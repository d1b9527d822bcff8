-- Uses: history_numbers
WITH fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5e0 * (q3 - q1) AS lower_fence, q3 + 1.5e0 * (q3 - q1) AS upper_fence
    FROM history_numbers
    GROUP BY column_name
)
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_null,
       q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence - 1e-6) AS n_below,
       count(*) FILTER (value > upper_fence + 1e-6) AS n_above
FROM history_numbers
JOIN fences USING (column_name)
GROUP BY ALL
