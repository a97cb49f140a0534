WITH proof_files AS (
    SELECT file_name, content, modified_at FROM main.proof_files
    UNION ALL
    SELECT 'recent/' || file_name, content, modified_at FROM recent_proof_files
), compared AS (
    SELECT tx_hash, s.day, s.chain, e.valid,
           CASE WHEN e.valid THEN concat_ws(
               ', ',
               if(lower(s.contract) = e.contract, NULL, 'contract'),
               if(s.block_number = e.block_number, NULL, 'block_number'),
               if(s.day = e.day, NULL, 'day'),
               if(s.chain = e.chain, NULL, 'chain'),
               if(lower(s.summary_hash) = e.summary_hash, NULL, 'summary_hash'),
               if(s.has_anomaly = e.has_anomaly, NULL, 'has_anomaly'),
               if(s.evidence_rows = e.evidence_rows, NULL, 'evidence_rows'),
               if(s.model = e.model, NULL, 'model'),
               if(s.uri = e.uri, NULL, 'uri')
           ) END AS differing_fields
    FROM {{saved_proofs}} s
    LEFT JOIN {{first_registry_events}} e USING (tx_hash)
)
SELECT tx_hash, day, chain,
       CASE WHEN valid THEN if(differing_fields = '', 'confirmed', 'contradicted')
            WHEN NOT valid THEN 'undecodable'
            WHEN tx_hash IN (SELECT tx_hash FROM tx_receipts) THEN 'no_matching_log'
            ELSE 'no_receipt' END AS status,
       differing_fields
FROM compared
