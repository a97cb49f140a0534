WITH whole AS (
    SELECT day, chain, route, count(rank) AS row_count,
           concat('[', string_agg(object, ',' ORDER BY rank), ']') AS text
    FROM {{briefing_routes}}
    LEFT JOIN {{supporting_rows}} USING (day, chain, route)
    GROUP BY ALL
)
SELECT * EXCLUDE text, left(text, 900000) AS source_rows_json, length(text) > 900000 AS truncated
FROM whole
