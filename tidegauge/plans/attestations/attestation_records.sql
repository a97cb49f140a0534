-- Needs a keccak256 function, which DuckDB does not come with.
SELECT day::VARCHAR AS day, chain, keccak256(coalesce(summary_text, '')) AS summary_hash, has_anomaly,
       CASE WHEN json_valid(source_rows_json) THEN json_array_length(source_rows_json) ELSE 0 END::BIGINT
           AS evidence_rows,
       coalesce(model, '') AS model, '' AS uri
FROM {{worded_flags}}
