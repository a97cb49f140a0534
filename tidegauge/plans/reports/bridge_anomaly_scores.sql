WITH nets AS (
    SELECT day, chain, bridge, sum(net_amount_usd) AS net FROM flows_daily GROUP BY ALL
)
SELECT d.day, d.chain, d.bridge, d.net::DOUBLE AS net_usd, count(h.net)::INT AS history_days,
       CASE WHEN count(h.net) >= 7 AND min(h.net) < max(h.net)
            THEN (d.net::DOUBLE - avg(h.net)) / stddev_samp(h.net) END AS zscore_30d,
       coalesce(abs(zscore_30d) >= 3, false) AS is_anom_bridge
FROM nets d
LEFT JOIN nets h ON h.chain = d.chain AND h.bridge = d.bridge AND h.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY d.day, d.chain, d.bridge, d.net
