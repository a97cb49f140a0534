WITH made AS (
    SELECT day, chain, model, summary_text, source_rows_json, received_at AS created_at
    FROM {{briefing_run}}
    JOIN {{evidence_snapshots}} USING (day, chain)
    JOIN briefing_requests USING (request_id)
)
SELECT *, 'inserted' AS action FROM made ANTI JOIN daily_briefings USING (day, chain)
UNION ALL
SELECT *, 'updated' FROM made SEMI JOIN daily_briefings USING (day, chain)
UNION ALL
SELECT *, 'kept' FROM daily_briefings ANTI JOIN made USING (day, chain)
