SELECT day, chain, request_id, left(usable_text, 3900) AS message, length(usable_text) > 3900 AS was_cut
FROM {{briefing_routes}}
JOIN {{stripped_replies}} USING (request_id)
WHERE usable_text IS NOT NULL
