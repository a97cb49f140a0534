-- Needs a keccak256 function, which DuckDB does not come with.
WITH asked AS (
    SELECT day, chain, keccak256(day || '|' || chain) AS registry_key
    FROM (SELECT DISTINCT day, chain FROM {{briefing_request_targets}} WHERE valid)
)
SELECT asked.*, summary_hash IS NOT NULL AS published,
       coalesce(summary_hash, '0x' || repeat('0', 64)) AS summary_hash
FROM asked
LEFT JOIN {{registry_state}} USING (registry_key)
