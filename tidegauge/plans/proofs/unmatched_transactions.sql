WITH receipts AS (
    SELECT DISTINCT tx_hash,
           coalesce(array_to_string([coalesce(l.topics[1], '') FOR l IN logs], ', '), '') AS first_topics
    FROM tx_receipts
)
SELECT lookup_id, tx_hash,
       CASE WHEN tx_hash IS NULL THEN 'no_hash'
            WHEN first_topics IS NULL THEN 'no_receipt'
            WHEN valid IS NULL THEN 'no_matching_log'
            ELSE 'undecodable' END AS status,
       if(status = 'no_matching_log', first_topics, NULL) AS topics_seen
FROM {{requested_hashes}}
LEFT JOIN receipts USING (tx_hash)
LEFT JOIN {{first_registry_events}} USING (tx_hash)
WHERE valid IS NOT TRUE
