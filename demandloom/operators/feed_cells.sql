-- One row per feed line and field: its text, and the date or number that the text spells.
-- Uses: missing_tokens
SELECT line_id, received_at, column_name, raw_value,
       CASE WHEN token IS NULL THEN raw_value END AS given,
       CASE WHEN column_name = 'date'
             AND regexp_full_match(raw_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND year(try_cast(raw_value AS DATE)) BETWEEN 1678 AND 2261
            THEN try_cast(raw_value AS DATE)::TIMESTAMP END AS as_date,
       CASE WHEN column_name NOT IN ('date', 'region', 'service_type')
             AND regexp_full_match(
                 raw_value, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
             AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE) END AS as_number,
       CASE WHEN column_name NOT IN ('region', 'service_type')
             AND as_date IS NULL AND as_number IS NULL
            THEN given END AS junk
FROM demand_feed UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    date, region, service_type, demand_units, capacity_allocated, cost_usd, availability,
    market_demand_index, gdp_growth, customer_growth_rate, industry_mix_index
))
LEFT JOIN missing_tokens ON token = raw_value
