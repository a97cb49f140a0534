SELECT f.day, f.chain, f.bridge, f.token_symbol,
       count(h.day)::INT AS active_days,
       f.net_amount_usd::DOUBLE AS net_usd_d,
       avg(h.in_amount_usd) AS in_usd_mean,
       avg(h.out_amount_usd) AS out_usd_mean,
       avg(h.net_amount_usd) AS net_usd_mean,
       (f.net_amount_usd::DOUBLE - net_usd_mean) / nullif(net_usd_mean, 0) AS net_vs_mean_pct
FROM flows_daily f
LEFT JOIN flows_daily h
       ON h.chain = f.chain AND h.bridge = f.bridge AND h.token_symbol = f.token_symbol
      AND h.day BETWEEN f.day - 7 AND f.day - 1
GROUP BY f.day, f.chain, f.bridge, f.token_symbol, f.net_amount_usd
