-- Uses: finite_history
WITH rated AS (
    SELECT record_id, rate_id, demand_units, cost_usd AS given_cost,
           coalesce(r.unit_price, if(h.service_type = 'Compute', 0.085e0, 0.022e0)) AS unit_price
    FROM finite_history h
    LEFT JOIN service_rates r
      ON r.service_type = h.service_type AND valid_from <= date::DATE AND isfinite(r.unit_price)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, rate_id DESC) = 1
)
SELECT record_id, rate_id, unit_price, coalesce(given_cost, demand_units * unit_price) AS cost_usd,
       given_cost IS NULL AND demand_units IS NOT NULL AS is_filled
FROM rated
