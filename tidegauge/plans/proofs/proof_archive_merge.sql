WITH saved AS {{saved_proofs}}, fresh AS {{proof_decode_run}}
SELECT *, 'inserted' AS action FROM fresh ANTI JOIN saved USING (tx_hash)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN saved USING (tx_hash)
UNION ALL
SELECT *, 'kept' FROM saved ANTI JOIN fresh USING (tx_hash)
