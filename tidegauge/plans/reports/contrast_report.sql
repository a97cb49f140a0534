WITH wanted AS (
    SELECT DISTINCT day, chain FROM {{briefing_request_targets}} WHERE valid
), both_levels AS (
    SELECT '_CHAIN' AS level, '_TOTAL' AS bridge, '_ALL' AS token_symbol, * FROM {{contrast_of_wanted_days}}
    UNION ALL BY NAME
    SELECT '_BRIDGE' AS level, * FROM {{pair_contrast}} SEMI JOIN wanted USING (day, chain)
)
SELECT *, (row_number() OVER report_order)::INT AS rank
FROM both_levels
WINDOW report_order AS (
    PARTITION BY day, chain ORDER BY level DESC, coalesce(abs(net_usd_d), 0) DESC, bridge, token_symbol
)
