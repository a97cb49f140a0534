WITH receivers AS (
    SELECT DISTINCT bridge_address AS wallet, lower(coalesce(bridge, 'unknown')) AS to_bridge
    FROM address_book
    WHERE chain = 'ethereum'
)
SELECT day, bridge AS from_bridge, to_bridge, token_symbol, count(*) AS legs,
       sum(coalesce(amount_usd, 0)) AS amount_usd
FROM {{bridge_transfer_legs}}
JOIN receivers USING (wallet)
WHERE is_outflow
GROUP BY ALL
