WITH parsed AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content END AS document FROM proof_files
), checked AS (
    SELECT file_name,
           CASE WHEN json_type(document, ['contract', 'txHash', 'day', 'chain', 'summaryHash', 'model', 'uri'])
                     = repeat(['VARCHAR'], 7)
                 AND json_type(document, 'hasAnomaly') = 'BOOLEAN'
                 AND json_type(document, 'blockNumber') LIKE '%BIGINT'
                 AND json_type(document, 'evidenceRows') LIKE '%BIGINT'
                 AND TRY_CAST(document ->> 'blockNumber' AS BIGINT) IS NOT NULL
                 AND TRY_CAST(document ->> 'evidenceRows' AS BIGINT) IS NOT NULL
                THEN document END AS proof
    FROM parsed
)
SELECT file_name, proof IS NOT NULL AS valid,
       proof ->> 'contract' AS contract,
       lower(proof ->> 'txHash') AS tx_hash,
       (proof ->> 'blockNumber')::BIGINT AS block_number,
       proof ->> 'day' AS day,
       proof ->> 'chain' AS chain,
       proof ->> 'summaryHash' AS summary_hash,
       (proof ->> 'hasAnomaly')::BOOLEAN AS has_anomaly,
       (proof ->> 'evidenceRows')::BIGINT AS evidence_rows,
       proof ->> 'model' AS model,
       proof ->> 'uri' AS uri
FROM checked
