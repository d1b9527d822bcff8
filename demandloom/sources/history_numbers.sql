-- One row per record of the history and numeric field.
-- Uses: finite_history
SELECT *
FROM finite_history UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    demand_units, capacity_allocated, cost_usd, availability,
    market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
))
