WITH moves AS (
    SELECT lower(from_address) AS sender, lower(to_address) AS receiver
    FROM token_transfers
    WHERE sender <> receiver AND lower(token_address) IN (SELECT address FROM {{stablecoin_rows}})
)
SELECT (row_number() OVER (ORDER BY least(senders, receivers) DESC, address))::INT AS rank, *
FROM (SELECT receiver AS address, count(DISTINCT sender) AS senders FROM moves GROUP BY 1)
JOIN (SELECT sender AS address, count(DISTINCT receiver) AS receivers FROM moves GROUP BY 1) USING (address)
WHERE NOT EXISTS (FROM address_book WHERE lower(chain) = 'ethereum' AND lower(bridge_address) = address)
QUALIFY rank <= 100
