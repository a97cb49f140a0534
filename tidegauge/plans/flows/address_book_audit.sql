WITH listed AS (
    SELECT lower(bridge_address) AS address, count(*) AS book_rows,
           count(DISTINCT lower(coalesce(bridge, 'unknown'))) AS bridges,
           bool_or(chain = 'ethereum' AND bridge_address = lower(bridge_address)) AS matchable
    FROM address_book
    WHERE lower(chain) = 'ethereum' AND bridge_address IS NOT NULL
    GROUP BY 1
)
SELECT address, book_rows, bridges, regexp_full_match(address, '0x[0-9a-f]{40}') AS well_formed, matchable,
       count(block_timestamp) AS transfers, max(block_timestamp) AS last_seen
FROM listed
LEFT JOIN token_transfers ON address IN (lower(from_address), lower(to_address))
GROUP BY ALL
