-- Each proof request with its hash in the form that receipts use.
SELECT lookup_id,
       CASE WHEN tx_hash <> '' THEN lower(if(starts_with(tx_hash, '0x'), tx_hash, '0x' || tx_hash)) END AS tx_hash
FROM proof_requests
