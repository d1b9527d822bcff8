-- Uses: cleaning_steps
SELECT line_id, date, region, service_type,
       capped_demand AS demand_units, capped_capacity AS capacity_allocated,
       filled_cost AS cost_usd, repaired_availability AS availability,
       market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
FROM cleaning_steps
