-- The rows behind each target's briefing, as JSON objects.
WITH evidence AS (
    SELECT * REPLACE (in_usd::VARCHAR AS in_usd, out_usd::VARCHAR AS out_usd, net_usd::VARCHAR AS net_usd)
    FROM {{anomaly_evidence}}
)
SELECT day, chain, 'anomaly' AS route, rank, to_json(struct_pack(*COLUMNS(* EXCLUDE rank))) AS object
FROM evidence
UNION ALL
SELECT day, chain, 'contrast', rank, to_json(struct_pack(*COLUMNS(* EXCLUDE rank)))
FROM {{contrast_report}}
