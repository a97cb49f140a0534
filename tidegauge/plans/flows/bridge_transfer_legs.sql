SELECT transaction_hash, log_index, block_timestamp, day, bridge, bridge_address, token_symbol,
       is_inflow, is_outflow, wallet, amount_usd
FROM {{matched_legs}}
WHERE reason IS NULL
