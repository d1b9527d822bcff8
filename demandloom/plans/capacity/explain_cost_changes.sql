-- Uses: series_days
WITH months AS (
    SELECT region, service_type, date_trunc('month', usage_day)::DATE AS month_start,
           count(*) AS n1, sum(demand_units) AS u1, sum(cost_usd) AS c1
    FROM series_days
    WHERE demand_units >= 0 AND cost_usd >= 0
    GROUP BY ALL
), previous AS (
    SELECT region, service_type, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           n1 AS n0, u1 AS u0, c1 AS c0
    FROM months
)
SELECT geography, service_type, month_start,
       sum(coalesce(c0, 0)) AS previous_cost, sum(coalesce(c1, 0)) AS total_cost,
       sum(if(u0 > 0 AND u1 > 0, c0 * (n1 / n0 - 1), 0)) AS days_effect,
       sum(if(u0 > 0 AND u1 > 0, c0 * (u1 / u0 - n1 / n0), 0)) AS demand_effect,
       sum(if(u0 > 0 AND u1 > 0, c1 - c0 * u1 / u0, 0)) AS price_effect,
       sum(if(u0 > 0 AND u1 > 0, 0, coalesce(c1, 0) - coalesce(c0, 0))) AS turnover_effect
FROM months FULL JOIN previous USING (region, service_type, month_start)
LEFT JOIN region_directory USING (region)
WHERE month_start > (SELECT min(date) FROM demand_history)
  AND month_start <= (SELECT max(date) FROM demand_history)
GROUP BY ALL
