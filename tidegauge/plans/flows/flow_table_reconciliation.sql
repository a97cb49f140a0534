WITH days AS (
    SELECT CAST(timezone('Asia/Tokyo', block_timestamp) AS DATE) AS day FROM token_transfers
), kept AS (
    FROM flows_daily
    WHERE chain = 'ethereum' AND day BETWEEN (SELECT min(day) FROM days) AND (SELECT max(day) FROM days)
)
SELECT day, bridge, token_symbol,
       CASE WHEN s.chain IS NULL THEN 'missing'
            WHEN c.chain IS NULL THEN 'leftover'
            WHEN s.in_amount_usd IS NOT DISTINCT FROM c.in_amount_usd
             AND s.out_amount_usd IS NOT DISTINCT FROM c.out_amount_usd
             AND s.net_amount_usd IS NOT DISTINCT FROM c.net_amount_usd
             AND s.tx_count = c.tx_count AND s.unique_wallets = c.unique_wallets THEN 'equal'
            ELSE 'differs' END AS status,
       s.net_amount_usd AS stored_net_usd, c.net_amount_usd AS computed_net_usd,
       s.tx_count AS stored_tx_count, c.tx_count AS computed_tx_count
FROM kept s
FULL JOIN {{daily_bridge_flows}} c USING (day, bridge, token_symbol)
