WITH expected AS (
    SELECT chain,
           unnest(generate_series(min(day), (SELECT max(day) FROM flows_daily), INTERVAL 1 DAY))::DATE AS day
    FROM flows_daily
    GROUP BY chain
), missing AS (
    SELECT *, 'flows' AS stage FROM expected ANTI JOIN flows_daily USING (chain, day)
    UNION ALL
    SELECT *, 'briefing' FROM expected ANTI JOIN daily_briefings USING (chain, day)
    UNION ALL
    SELECT *, 'attestation' FROM expected e ANTI JOIN {{latest_publications}} ON entry = e.day || '|' || e.chain
), islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY chain, stage ORDER BY day))::INT AS island FROM missing
)
SELECT chain, stage, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM islands
GROUP BY chain, stage, island
