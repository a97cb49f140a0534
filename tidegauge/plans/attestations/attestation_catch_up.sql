WITH sent AS (
    SELECT DISTINCT tx_hash FROM tx_receipts WHERE lower(from_address) = '0x9772d832c60bfdc53cd562f23e5b74cb7c949319'
)
SELECT a.day, a.chain, a.summary_hash, if(r.entry IS NULL, 'unpublished', 'outdated') AS reason,
       (SELECT count(*) FROM sent) + row_number() OVER (ORDER BY a.day, a.chain) - 1 AS nonce
FROM {{attestation_records}} a
LEFT JOIN {{latest_publications}} r ON r.entry = a.day || '|' || a.chain
WHERE a.summary_hash IS DISTINCT FROM r.summary_hash
