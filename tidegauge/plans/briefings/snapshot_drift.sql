WITH arrays AS (
    SELECT day, chain, json_extract(CASE WHEN json_valid(source_rows_json) THEN source_rows_json END, '$[*]') AS items
    FROM daily_briefings
), elements AS (
    SELECT day, chain, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item FROM arrays
), quoted AS (
    SELECT day, chain, position, item ->> '$.bridge' AS bridge, item ->> '$.token_symbol' AS token_symbol,
           TRY_CAST(coalesce(item ->> '$.net_usd', item ->> '$.net_usd_d') AS DECIMAL(32, 2)) AS snapshot_net_usd
    FROM elements
    WHERE json_type(item, '$.bridge') = 'VARCHAR' AND json_type(item, '$.token_symbol') = 'VARCHAR'
      AND (item ->> '$.level') IS DISTINCT FROM '_CHAIN'
)
SELECT quoted.*, round(net_amount_usd, 2)::DECIMAL(32, 2) AS current_net_usd,
       current_net_usd - snapshot_net_usd AS drift_usd
FROM quoted
LEFT JOIN flows_daily USING (day, chain, bridge, token_symbol)
