-- Uses: key_spelling_variants
SELECT feed.* REPLACE (
           coalesce(r.preferred, region) AS region,
           coalesce(s.preferred, service_type) AS service_type
       ),
       (r.preferred <> r.spelling OR s.preferred <> s.spelling) IS TRUE AS is_respelled
FROM demand_feed feed
LEFT JOIN key_spelling_variants r ON r.column_name = 'region' AND r.spelling = region
LEFT JOIN key_spelling_variants s ON s.column_name = 'service_type' AND s.spelling = service_type
