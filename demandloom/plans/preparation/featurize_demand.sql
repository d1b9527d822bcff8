-- Uses: clean_demand
WITH looked_back AS (
    SELECT *, region IS NOT NULL AND service_type IS NOT NULL AS in_series,
           lag(demand_units, 1) OVER series AS back_1,
           lag(demand_units, 7) OVER series AS back_7,
           list(demand_units) OVER (series ROWS 6 PRECEDING) AS last_seven
    FROM clean_demand
    WINDOW series AS (PARTITION BY region, service_type ORDER BY date, line_id)
)
SELECT * EXCLUDE (in_series, back_1, back_7, last_seven),
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (isodow(date) - 1)::INT AS day_of_week, quarter(date)::INT AS quarter,
       CASE WHEN in_series THEN back_1 END AS lag_1,
       CASE WHEN in_series THEN back_7 END AS lag_7,
       CASE WHEN in_series AND list_count(last_seven) = 7 THEN list_avg(last_seven)
       END AS rolling_mean_7,
       lag_1 + lag_7 + rolling_mean_7 IS NOT NULL AS is_complete,
       if(5 * (rank() OVER (ORDER BY date) - 1) <= 4 * (count(*) OVER () - 1), 'train', 'test')
           AS split
FROM looked_back
