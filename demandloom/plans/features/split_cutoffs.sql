-- Uses: history_cutoffs
WITH series AS (
    SELECT epoch_us(min(date))::HUGEINT * 100 AS fine_start
    FROM demand_history
    WHERE region IS NOT NULL AND service_type IS NOT NULL
    GROUP BY region, service_type
)
SELECT train_percent,
       date_trunc('second', make_timestamp(((fine_cutoff + 50000000) // 100)::BIGINT)) AS cutoff,
       (SELECT count(*) FROM demand_history WHERE epoch_us(date)::HUGEINT * 100 <= fine_cutoff)
           AS n_train,
       (SELECT count(*) FROM demand_history WHERE epoch_us(date)::HUGEINT * 100 > fine_cutoff)
           AS n_test,
       (SELECT count(*) FROM series WHERE fine_start > fine_cutoff) AS n_unseen_series
FROM history_cutoffs
