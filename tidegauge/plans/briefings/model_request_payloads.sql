WITH bridges AS (
    SELECT day, chain, list(bridge ORDER BY rank) AS names FROM {{top_anomalous_bridges}} GROUP BY ALL
), shown AS (
    SELECT day, chain, route, list(object ORDER BY rank) AS objects
    FROM {{supporting_rows}}
    WHERE route = 'contrast' OR rank <= 100
    GROUP BY ALL
)
SELECT day, chain, route, coalesce(names, []) AS anomaly_bridges, coalesce(len(objects), 0) AS payload_rows,
       if(route = 'anomaly',
          json_object('date', day, 'chain', chain, 'anomaly_bridges', names, 'evidence', coalesce(objects, [])),
          json_object('date', day, 'chain', chain, 'contrast', objects))::VARCHAR AS payload_json
FROM {{briefing_routes}}
LEFT JOIN bridges USING (day, chain)
LEFT JOIN shown USING (day, chain, route)
