-- Uses: finite_history
WITH sides AS (
    SELECT record_id, region, service_type, date,
           if(5 * (rank() OVER (ORDER BY date) - 1) <= 4 * (count(*) OVER () - 1), 'train', 'test')
               AS split,
           demand_units
    FROM finite_history
    WHERE region IS NOT NULL AND service_type IS NOT NULL
), filled AS (
    SELECT *, coalesce(
        demand_units,
        median(if(split = 'train', demand_units, NULL)) OVER (PARTITION BY region, service_type)
    ) AS value
    FROM sides
), with_quartiles AS (
    SELECT *, (SELECT quantile_cont(value, [0.25, 0.75]) FROM filled WHERE split = 'train') AS q
    FROM filled
), prepared AS (
    SELECT * EXCLUDE (value, q), CASE WHEN value IS NOT NULL THEN least(
        greatest(value, q[1] - 1.5e0 * (q[2] - q[1])), q[2] + 1.5e0 * (q[2] - q[1])
    ) END AS prepared_demand
    FROM with_quartiles
)
SELECT *, lag(prepared_demand, 1) OVER series AS lag_1,
       lag(prepared_demand, 7) OVER series AS lag_7,
       if(count(prepared_demand) OVER seven = 7, avg(prepared_demand) OVER seven, NULL)
           AS prior_mean_7
FROM prepared
WINDOW series AS (PARTITION BY region, service_type ORDER BY date, record_id),
       seven AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
