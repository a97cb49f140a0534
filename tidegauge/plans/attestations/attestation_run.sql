WITH sized AS (
    SELECT *, [printf('%064x', strlen(s)) || lower(hex(s)) || repeat('00', (32 - strlen(s) % 32) % 32)
               FOR s IN [day, chain, model, uri]] AS bodies
    FROM {{attestation_records}}
), placed AS (
    SELECT *, [printf('%064x', 224 + coalesce(length(array_to_string(bodies[:n], '')), 0) // 2)
               FOR n IN range(4)] AS offsets
    FROM sized
)
SELECT * EXCLUDE (bodies, offsets),
       row_number() OVER (ORDER BY day, chain) - 1 AS nonce,
       keccak256(day || '|' || chain) AS registry_key,
       concat('0xe5d69733', offsets[1], offsets[2], summary_hash[3:],
              printf('%064x%064x', has_anomaly::INT, evidence_rows), offsets[3], offsets[4],
              array_to_string(bodies, '')) AS call_data
FROM placed
