SELECT day, chain, lower(summary_hash) AS summary_hash, tx_hash, block_number,
       count(*) OVER same_entry AS proofs,
       count(DISTINCT lower(summary_hash)) OVER same_entry AS digests
FROM {{saved_proofs}}
WHERE lower(contract) = '0x13375db3793a05ebbb2f84cfde77c796a736b29c'
WINDOW same_entry AS (PARTITION BY day, chain)
QUALIFY row_number() OVER (same_entry ORDER BY block_number DESC, tx_hash DESC) = 1
