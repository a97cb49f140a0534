SELECT l.address AS contract, tx_hash, e.block_number, day, chain, summary_hash, has_anomaly, evidence_rows,
       model, uri
FROM {{first_registry_events}} e
JOIN {{publish_logs}} l USING (tx_hash, position)
WHERE valid AND tx_hash IN (SELECT tx_hash FROM {{requested_hashes}})
