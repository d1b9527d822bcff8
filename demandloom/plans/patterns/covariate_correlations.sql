-- Uses: finite_history
WITH scoped AS (
    FROM finite_history WHERE region IS NOT NULL AND service_type IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS region, NULL AS service_type) FROM finite_history
), pairs AS (
    SELECT region, service_type, covariate,
           if(value IS NULL, NULL, demand_units) AS x, if(demand_units IS NULL, NULL, value) AS y
    FROM scoped UNPIVOT INCLUDE NULLS (value FOR covariate IN (
        market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
    ))
), ranked AS (
    SELECT *,
           rank() OVER (scope ORDER BY x NULLS LAST)
               + (count(*) OVER (PARTITION BY region, service_type, covariate, x) - 1) / 2
               AS x_rank,
           rank() OVER (scope ORDER BY y NULLS LAST)
               + (count(*) OVER (PARTITION BY region, service_type, covariate, y) - 1) / 2 AS y_rank
    FROM pairs
    WINDOW scope AS (PARTITION BY region, service_type, covariate)
), measured AS (
    SELECT region, service_type, covariate, count(x) AS n_pairs,
           n_pairs >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined,
           corr(x, y) AS of_values, corr(x_rank, y_rank) FILTER (x IS NOT NULL) AS of_ranks
    FROM ranked
    GROUP BY region, service_type, covariate
)
SELECT region, service_type, covariate, n_pairs,
       if(is_defined, of_values, NULL) AS pearson, if(is_defined, of_ranks, NULL) AS spearman
FROM measured
