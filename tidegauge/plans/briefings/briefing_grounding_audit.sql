WITH texts AS (
    SELECT day, chain, lower(coalesce(summary_text, '')) AS text,
           json_type(CASE WHEN json_valid(source_rows_json) THEN source_rows_json END) AS kind
    FROM daily_briefings
), known AS (
    SELECT DISTINCT lower(bridge) AS name FROM flows_daily WHERE bridge <> ''
), named AS (
    SELECT day, chain, list(name ORDER BY name) AS names
    FROM texts
    JOIN known ON CASE WHEN contains(text, name)
                       THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(name) || '($|[^a-z0-9])') END
    GROUP BY day, chain
), quoted AS (
    SELECT day, chain, list(lower(bridge)) AS supported FROM {{snapshot_drift}} GROUP BY day, chain
)
SELECT day, chain, len(regexp_extract_all(text, '[^\t-\r\x85\pZ]+')) AS words,
       words BETWEEN 150 AND 220 AS length_ok,
       coalesce(len(names), 0) AS named_bridges,
       kind IS NOT DISTINCT FROM 'ARRAY' AS evidence_readable,
       [name FOR name IN coalesce(names, []) IF NOT list_contains(coalesce(supported, []), name)] AS unsupported_bridges
FROM texts
LEFT JOIN named USING (day, chain)
LEFT JOIN quoted USING (day, chain)
