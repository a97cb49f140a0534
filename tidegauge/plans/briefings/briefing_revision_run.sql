-- Needs a keccak256 function, which DuckDB does not come with.
WITH answered AS (
    SELECT request_id, day, chain, received_at, usable_text, coalesce(usable_text, summary_text) AS text
    FROM {{briefing_request_targets}}
    JOIN briefing_requests USING (request_id)
    JOIN {{fallback_briefings}} USING (day, chain)
    LEFT JOIN {{stripped_replies}} USING (request_id)
), originals AS (
    SELECT day, chain, coalesce(summary_text, '') AS original FROM daily_briefings
)
SELECT request_id, day, chain, (row_number() OVER in_turn)::INT AS revision, usable_text IS NULL AS fallback,
       keccak256(text) AS summary_hash,
       text IS DISTINCT FROM coalesce(lag(text) OVER in_turn, original) AS changed,
       left(usable_text, 3900) AS message
FROM answered
LEFT JOIN originals USING (day, chain)
WINDOW in_turn AS (PARTITION BY day, chain ORDER BY received_at, request_id)
