WITH moves AS (
    SELECT DISTINCT * FROM {{bridge_transfer_legs}}
    WHERE wallet IS NOT NULL AND amount_usd > 0 AND NOT (is_inflow AND is_outflow)
), withdrawals AS (
    FROM moves
    WHERE is_outflow
    QUALIFY 1 = row_number() OVER (
        PARTITION BY wallet, block_timestamp
        ORDER BY log_index DESC, bridge DESC, token_symbol DESC, amount_usd DESC
    )
), paired AS (
    SELECT d.day, w.bridge AS from_bridge, w.token_symbol AS from_token, d.bridge AS to_bridge,
           d.token_symbol AS to_token, d.wallet, d.amount_usd,
           (epoch_us(d.block_timestamp) - epoch_us(w.block_timestamp)) / 1e6 AS gap
    FROM (FROM moves WHERE is_inflow) d
    ASOF LEFT JOIN withdrawals w ON d.wallet = w.wallet AND d.block_timestamp > w.block_timestamp
)
SELECT day, from_bridge, from_token, to_bridge, to_token, count(*) AS hops, count(DISTINCT wallet) AS wallets,
       sum(amount_usd) AS deposited_usd, avg(gap) AS mean_gap_seconds
FROM paired
WHERE from_bridge <> to_bridge AND gap <= 3600
GROUP BY ALL
