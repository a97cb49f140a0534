SELECT day, chain, request_id, model, usable_text IS NULL AS fallback,
       CASE WHEN route = 'anomaly' THEN if(fallback, 'vertex_failed', '')
            ELSE if(fallback, 'no_anomaly_fallback', 'no_anomaly') END AS reason,
       row_count, coalesce(usable_text, summary_text) AS summary_text
FROM {{briefing_routes}}
JOIN {{fallback_briefings}} USING (day, chain, route)
JOIN {{evidence_snapshots}} USING (day, chain, route)
LEFT JOIN {{stripped_replies}} USING (request_id)
