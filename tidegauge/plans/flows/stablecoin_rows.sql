-- The token rows that count as stablecoins.
SELECT lower(address) AS address, upper(symbol) AS token_symbol, decimals
FROM tokens
WHERE upper(symbol) IN ('USDT', 'USDC', 'DAI', 'TUSD', 'USDP', 'FRAX', 'USDE')
