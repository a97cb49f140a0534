-- Stablecoin transfers of a positive value between two different addresses.
WITH bridges AS (
    SELECT bridge_address FROM address_book WHERE chain = 'ethereum' AND bridge_address IS NOT NULL
)
SELECT lower(from_address) AS sender, lower(to_address) AS receiver, transaction_hash, block_timestamp,
       lower(from_address) IN (FROM bridges) AS from_bridge, lower(to_address) IN (FROM bridges) AS to_bridge
FROM token_transfers
WHERE sender <> receiver AND regexp_full_match(value, '0*[1-9][0-9]*')
  AND lower(token_address) IN (SELECT address FROM {{stablecoin_rows}})
