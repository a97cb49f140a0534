SELECT day, 'ethereum' AS chain, bridge, token_symbol,
       sum(if(is_inflow, amount_usd, 0)) AS in_amount_usd,
       sum(if(is_outflow, amount_usd, 0)) AS out_amount_usd,
       in_amount_usd - out_amount_usd AS net_amount_usd,
       count(*) AS tx_count,
       count(DISTINCT wallet) AS unique_wallets
FROM {{bridge_transfer_legs}}
GROUP BY day, bridge, token_symbol
