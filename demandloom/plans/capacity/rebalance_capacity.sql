-- Uses: series_days
WITH members AS (
    SELECT region, service_type, usage_day, geography,
           sum(capacity_allocated) OVER pool AS pool_capacity,
           1.25e0 * demand_units AS wanted_units,
           list(wanted_units) OVER pool AS all_wants
    FROM series_days
    JOIN region_directory USING (region)
    WHERE demand_units >= 0 AND capacity_allocated >= 0 AND geography IS NOT NULL
    WINDOW pool AS (PARTITION BY geography, service_type, usage_day)
), judged AS (
    SELECT * EXCLUDE (all_wants),
           list_sum([least(want, wanted_units) FOR want IN all_wants]) <= pool_capacity AS is_met
    FROM members
)
SELECT * EXCLUDE (is_met),
       if(is_met, wanted_units,
          (pool_capacity - sum(if(is_met, wanted_units, 0)) OVER pool)
              / count(*) FILTER (NOT is_met) OVER pool) AS granted_units
FROM judged
WINDOW pool AS (PARTITION BY geography, service_type, usage_day)
