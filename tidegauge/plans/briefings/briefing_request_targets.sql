WITH parsed AS (
    SELECT *, CASE WHEN is_json AND json_valid(body) THEN body END AS document FROM briefing_requests
), given AS (
    SELECT request_id, received_at,
           coalesce(
               nullif(query_day, ''),
               CASE WHEN json_type(document, '$.day') = 'VARCHAR' THEN nullif(document ->> '$.day', '') END
           ) AS day_text,
           coalesce(
               nullif(query_chain, ''),
               CASE WHEN json_type(document, '$.chain') = 'VARCHAR' THEN nullif(document ->> '$.chain', '') END
           ) AS chain_text
    FROM parsed
)
SELECT request_id,
       CASE WHEN day_text IS NULL THEN CAST(timezone('Asia/Tokyo', received_at) AS DATE) - 1
            WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_text >= '0001'
            THEN TRY_CAST(day_text AS DATE) END AS day,
       lower(coalesce(chain_text, 'ethereum')) AS chain,
       day IS NOT NULL AS valid
FROM given
