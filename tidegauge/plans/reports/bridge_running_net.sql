WITH calendar AS (
    SELECT unnest(generate_series(min(day), (SELECT max(day) FROM flows_daily), INTERVAL 1 DAY))::DATE AS day,
           chain, bridge
    FROM flows_daily
    GROUP BY chain, bridge
), running AS (
    SELECT day, chain, bridge, sum(coalesce(net_amount_usd, 0)) AS net_usd,
           sum(net_usd) OVER (PARTITION BY chain, bridge ORDER BY day) AS running_net_usd
    FROM calendar
    LEFT JOIN flows_daily USING (day, chain, bridge)
    GROUP BY day, chain, bridge
)
SELECT *, greatest(max(running_net_usd) OVER so_far, 0) - running_net_usd AS drawdown_usd
FROM running
WINDOW so_far AS (PARTITION BY chain, bridge ORDER BY day)
