WITH targets AS (
    SELECT day, chain, last(request_id ORDER BY received_at, request_id) AS request_id, count(*) AS requests
    FROM {{briefing_request_targets}}
    JOIN briefing_requests USING (request_id)
    WHERE valid
    GROUP BY day, chain
), flags AS (
    SELECT day, chain, count(*) AS bridges FROM {{top_anomalous_bridges}} GROUP BY ALL
)
SELECT targets.*, coalesce(bridges, 0)::INT AS flagged, if(flagged > 0, 'anomaly', 'contrast') AS route
FROM targets
LEFT JOIN flags USING (day, chain)
