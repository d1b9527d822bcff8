-- Uses: clean_demand
WITH steps AS (
    SELECT region, service_type,
           date - lag(date) OVER (PARTITION BY region, service_type ORDER BY date) AS step
    FROM clean_demand
    WHERE region IS NOT NULL AND service_type IS NOT NULL
), gapped AS (
    SELECT DISTINCT region, service_type FROM steps WHERE step > INTERVAL 24 HOUR
), distributions AS (
    SELECT column_name, count(value)::DOUBLE AS count, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
           median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM clean_demand
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (demand_units, capacity_allocated))
    GROUP BY column_name
), null_counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (line_id))) FROM clean_demand
), findings AS (
    SELECT 'n_rows' AS metric, count(*)::DOUBLE AS metric_value FROM clean_demand
    UNION ALL BY NAME SELECT 'n_columns' AS metric, 11 AS metric_value
    UNION ALL BY NAME SELECT 'n_series_with_gaps' AS metric, count(*) AS metric_value FROM gapped
    UNION ALL BY NAME SELECT 'gap_free' AS metric, (count(*) = 0)::INT AS metric_value FROM gapped
    UNION ALL BY NAME SELECT 'has_gap' AS metric, 1 AS metric_value, * FROM gapped
    UNION ALL BY NAME
    SELECT 'n_null' AS metric, *
    FROM (UNPIVOT null_counts ON COLUMNS(*) INTO NAME column_name VALUE metric_value)
    UNION ALL BY NAME
    SELECT *
    FROM distributions
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (count, mean, std, min, p25, p50, p75, max))
)
SELECT metric, column_name, region, service_type, metric_value FROM findings
