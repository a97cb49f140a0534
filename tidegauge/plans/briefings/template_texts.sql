-- The template briefing for each (day, chain, route) of a relation called routed.
WITH quoted AS (
    SELECT *, 'anomaly' AS route FROM {{anomaly_evidence}}
    UNION ALL
    SELECT *, 'contrast' FROM {{bridge_evidence}}
), listed AS (
    SELECT day, chain, route,
           string_agg(
               printf('- %s/%s %s: net≈%s, tx=%d, wallets=%d',
                      chain, bridge, token_symbol, coalesce(net_usd::VARCHAR, 'None'), tx_count, unique_wallets),
               chr(10) ORDER BY rank
           ) AS flow_lines
    FROM quoted
    WHERE rank <= 5
    GROUP BY ALL
)
SELECT day, chain, route,
       concat_ws(
           chr(10),
           '[Cross-Chain Flow Briefing | ' || day || ']',
           if(route = 'anomaly',
              'Conclusion: Anomaly detected but model failed (fallback).',
              'Conclusion: No significant anomaly.'),
           coalesce('Top flows:' || chr(10) || flow_lines, 'Top flows: none.'),
           'Action: keep watching major bridges/tokens; set threshold alerts for large addresses.'
       ) AS summary_text
FROM routed
LEFT JOIN listed USING (day, chain, route)
