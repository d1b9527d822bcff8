-- The exact quantiles of the history's dates, in hundredths of a microsecond.
WITH positions AS (
    SELECT list(epoch_us(date)::HUGEINT ORDER BY date) AS micros,
           unnest([50, 60, 70, 80, 90]) AS train_percent
    FROM demand_history
), placed AS (
    SELECT *, train_percent * (len(micros) - 1) AS hundredths FROM positions
)
SELECT train_percent,
       micros[hundredths // 100 + 1] * (100 - hundredths % 100)
       + micros[(hundredths + 99) // 100 + 1] * (hundredths % 100) AS fine_cutoff
FROM placed
