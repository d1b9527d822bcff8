-- Uses: history_numbers, history_cutoffs
WITH sides AS (
    SELECT column_name, value,
           epoch_us(date)::HUGEINT * 100
               <= (SELECT fine_cutoff FROM history_cutoffs WHERE train_percent = 80) AS is_train
    FROM history_numbers
), shares AS (
    SELECT *,
           count(value) FILTER (is_train) OVER up_to
               / nullif(count(value) FILTER (is_train) OVER whole, 0) AS train_share,
           count(value) FILTER (NOT is_train) OVER up_to
               / nullif(count(value) FILTER (NOT is_train) OVER whole, 0) AS test_share
    FROM sides
    WINDOW whole AS (PARTITION BY column_name), up_to AS (whole ORDER BY value)
)
SELECT column_name,
       count(value) FILTER (is_train) AS n_train, count(value) FILTER (NOT is_train) AS n_test,
       avg(value) FILTER (is_train) AS mean_train, avg(value) FILTER (NOT is_train) AS mean_test,
       max(abs(train_share - test_share)) AS ks_distance
FROM shares
GROUP BY column_name
