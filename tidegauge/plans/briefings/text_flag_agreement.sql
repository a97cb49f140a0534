WITH compared AS (
    SELECT chain, has_anomaly,
           EXISTS (FROM bridge_flows_anoms m WHERE m.day = b.day AND m.chain = b.chain AND is_anom_bridge) AS flagged
    FROM {{worded_flags}} b
)
SELECT chain, count(*) AS briefings,
       count(*) FILTER (has_anomaly AND flagged) AS both_flags,
       count(*) FILTER (has_anomaly AND NOT flagged) AS text_only,
       count(*) FILTER (flagged AND NOT has_anomaly) AS monitor_only,
       count(*) FILTER (NOT has_anomaly AND NOT flagged) AS neither,
       (both_flags + neither) / briefings AS agreement
FROM compared
GROUP BY chain
