SELECT day, bridge, token_symbol,
       o.net_amount_usd AS old_net_usd, n.net_amount_usd AS new_net_usd,
       o.tx_count AS old_tx_count, n.tx_count AS new_tx_count,
       o.unique_wallets AS old_wallets, n.unique_wallets AS new_wallets
FROM {{flows_under_merged_book}} n
LEFT JOIN {{daily_bridge_flows}} o USING (day, bridge, token_symbol)
WHERE o.tx_count IS DISTINCT FROM n.tx_count
