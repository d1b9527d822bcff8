-- Uses: featurize_demand
SELECT * EXCLUDE (is_complete) FROM featurize_demand WHERE is_complete
