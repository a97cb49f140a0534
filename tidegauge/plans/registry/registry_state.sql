-- Needs a keccak256 function, which DuckDB does not come with.
SELECT keccak256(entry) AS registry_key, day, chain, summary_hash, tx_hash, block_number, nth AS publish_count
FROM {{latest_publications}}
