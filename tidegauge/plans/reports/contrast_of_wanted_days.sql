-- A chain's figures and baselines for each (day, chain) of a relation called wanted.
WITH totals AS (
    SELECT day, chain, sum(in_amount_usd) AS i, sum(out_amount_usd) AS o, sum(net_amount_usd) AS n,
           sum(tx_count)::BIGINT AS t, sum(unique_wallets)::BIGINT AS u
    FROM flows_daily
    GROUP BY ALL
), aged AS (
    SELECT w.day, w.chain, w.day - h.day AS age, i, o, n, t, u
    FROM wanted w
    LEFT JOIN totals h ON h.chain = w.chain AND h.day BETWEEN w.day - 7 AND w.day
)
SELECT day, chain,
       (max(i) FILTER (age = 0))::DOUBLE AS in_usd_d,
       (max(o) FILTER (age = 0))::DOUBLE AS out_usd_d,
       (max(n) FILTER (age = 0))::DOUBLE AS net_usd_d,
       max(t) FILTER (age = 0) AS txs_d,
       max(u) FILTER (age = 0) AS uw_d,
       (max(i) FILTER (age = 1))::DOUBLE AS in_usd_p1,
       (max(o) FILTER (age = 1))::DOUBLE AS out_usd_p1,
       (max(n) FILTER (age = 1))::DOUBLE AS net_usd_p1,
       max(t) FILTER (age = 1) AS txs_p1,
       max(u) FILTER (age = 1) AS uw_p1,
       avg(i) FILTER (age > 0) AS in_usd_7avg,
       avg(o) FILTER (age > 0) AS out_usd_7avg,
       avg(n) FILTER (age > 0) AS net_usd_7avg,
       avg(t) FILTER (age > 0) AS txs_7avg,
       avg(u) FILTER (age > 0) AS uw_7avg,
       (net_usd_d - net_usd_p1) / nullif(net_usd_p1, 0) AS net_dod_pct,
       (net_usd_d - net_usd_7avg) / nullif(net_usd_7avg, 0) AS net_vs7d_pct
FROM aged
GROUP BY day, chain
