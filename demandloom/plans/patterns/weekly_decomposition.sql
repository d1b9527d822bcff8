-- Uses: series_days
WITH trends AS (
    SELECT region, service_type, usage_day, demand_units,
           if(count(*) OVER centred = 7, avg(demand_units) OVER centred, NULL) AS trend,
           if(trend > 1e-6, demand_units / trend, NULL) AS ratio
    FROM series_days
    WHERE demand_units IS NOT NULL
    WINDOW centred AS (PARTITION BY region, service_type ORDER BY usage_day
                       RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)
)
SELECT * EXCLUDE (ratio),
       median(ratio) OVER (PARTITION BY region, service_type, isodow(usage_day)) AS weekday_factor,
       if(weekday_factor > 1e-6, demand_units / weekday_factor, NULL) AS adjusted_demand,
       if(weekday_factor > 1e-6, ratio / weekday_factor, NULL) AS remainder
FROM trends
