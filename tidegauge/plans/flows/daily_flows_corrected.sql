WITH tidy_transfers AS (
    SELECT DISTINCT transaction_hash, log_index, block_number, block_timestamp, value,
           lower(token_address) AS token_address, lower(from_address) AS from_address,
           lower(to_address) AS to_address
    FROM token_transfers
), tidy_tokens AS (
    SELECT DISTINCT lower(address) AS address, upper(symbol) AS symbol, decimals FROM tokens
), tidy_book AS (
    SELECT DISTINCT lower(chain) AS chain, lower(coalesce(bridge, 'unknown')) AS bridge,
           lower(bridge_address) AS bridge_address
    FROM address_book
), legs AS (
    WITH token_transfers AS (FROM tidy_transfers), tokens AS (FROM tidy_tokens), address_book AS (FROM tidy_book)
    FROM {{bridge_transfer_legs}}
)
SELECT day, 'ethereum' AS chain, bridge, token_symbol,
       sum(if(is_inflow, amount_usd, 0)) AS in_amount_usd,
       sum(if(is_outflow, amount_usd, 0)) AS out_amount_usd,
       in_amount_usd - out_amount_usd AS net_amount_usd,
       count(DISTINCT transaction_hash) AS tx_count,
       count(DISTINCT wallet) AS unique_wallets
FROM legs l
WHERE NOT EXISTS (
    FROM tidy_book b WHERE b.chain = 'ethereum' AND b.bridge = l.bridge AND b.bridge_address = l.wallet
)
GROUP BY day, bridge, token_symbol
