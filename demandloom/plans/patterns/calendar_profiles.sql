-- Uses: series_days
WITH cells AS (
    SELECT region, service_type, demand_units,
           avg(demand_units) OVER (PARTITION BY region, service_type) AS series_mean,
           unnest(['year', 'quarter', 'month', 'day', 'day_of_week']) AS calendar_field,
           unnest([year(usage_day), quarter(usage_day), month(usage_day), day(usage_day),
                   isodow(usage_day) - 1])::INT AS field_value
    FROM series_days
    WHERE demand_units IS NOT NULL
)
SELECT region, service_type, calendar_field, field_value, count(*)::INT AS n_days,
       avg(demand_units) AS mean_demand,
       if(max(series_mean) > 1e-6, mean_demand / max(series_mean), NULL) AS demand_index
FROM cells
GROUP BY region, service_type, calendar_field, field_value
