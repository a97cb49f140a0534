SELECT transaction_hash, log_index, day, bridge, token_symbol, value, decimals, reason
FROM {{matched_legs}}
WHERE reason IS NOT NULL
