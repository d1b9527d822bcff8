-- Uses: series_days
WITH scored AS (
    SELECT service_type, demand_units, avg(demand_units) OVER last_week AS week_mean
    FROM series_days
    WHERE demand_units >= 0
    WINDOW last_week AS (PARTITION BY region, service_type ORDER BY usage_day
                         RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER last_week = 7
), plans AS (
    SELECT *, ratio_percent / 100 * week_mean AS planned
    FROM (SELECT *, unnest([100, 110, 125, 150, 200]) AS ratio_percent FROM scored)
)
SELECT service_type, ratio_percent, count(*) AS n_days,
       count(*) FILTER (demand_units > planned + 1e-6) AS n_short, sum(planned) AS planned_units,
       sum(demand_units) AS demanded_units, sum(least(demand_units, planned)) AS served_units
FROM plans
GROUP BY service_type, ratio_percent
