-- Each stage's result takes the place of the stored table of the same name.
WITH flows_daily AS {{daily_bridge_flows}},
bridge_flows_anoms AS {{bridge_anomaly_scores}},
routed AS (
    SELECT day, chain, if(bool_or(is_anom_bridge), 'anomaly', 'contrast') AS route
    FROM bridge_flows_anoms
    GROUP BY ALL
),
daily_briefings AS {{template_texts}},
sizes AS (
    SELECT day, 'anomaly' AS route, count(*) AS evidence_rows FROM {{anomaly_evidence}} GROUP BY day
    UNION ALL
    SELECT day, 'contrast', count(*) + 1 FROM flows_daily GROUP BY day
)
SELECT day, chain, route, summary_text, keccak256(summary_text) AS summary_hash, has_anomaly, evidence_rows
FROM {{worded_flags}}
JOIN sizes USING (day, route)
