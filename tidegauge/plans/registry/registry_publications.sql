-- The registry's decodable events, numbered in chain order within their entry.
SELECT *, day || '|' || chain AS entry,
       row_number() OVER (PARTITION BY entry ORDER BY block_number, log_index NULLS FIRST, tx_hash, position) AS nth
FROM {{registry_events}}
WHERE valid AND contract = '0x13375db3793a05ebbb2f84cfde77c796a736b29c'
