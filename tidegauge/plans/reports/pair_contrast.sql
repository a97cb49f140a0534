SELECT day, chain, bridge, token_symbol,
       in_amount_usd::DOUBLE AS in_usd_d,
       out_amount_usd::DOUBLE AS out_usd_d,
       net_amount_usd::DOUBLE AS net_usd_d,
       tx_count AS txs_d,
       unique_wallets AS uw_d,
       earlier.*,
       (net_usd_d - net_usd_p1) / nullif(net_usd_p1, 0) AS net_dod_pct,
       (net_usd_d - net_usd_7avg) / nullif(net_usd_7avg, 0) AS net_vs7d_pct,
       net_usd_d / nullif(sum(net_amount_usd) OVER (PARTITION BY day, chain), 0)::DOUBLE AS net_share_of_chain
FROM flows_daily f, LATERAL (
    SELECT (max(h.in_amount_usd) FILTER (h.day = f.day - 1))::DOUBLE AS in_usd_p1,
           (max(h.out_amount_usd) FILTER (h.day = f.day - 1))::DOUBLE AS out_usd_p1,
           (max(h.net_amount_usd) FILTER (h.day = f.day - 1))::DOUBLE AS net_usd_p1,
           sum(h.in_amount_usd)::DOUBLE AS in_usd_7avg,
           sum(h.out_amount_usd)::DOUBLE AS out_usd_7avg,
           sum(h.net_amount_usd)::DOUBLE AS net_usd_7avg
    FROM flows_daily h
    WHERE h.chain = f.chain AND h.bridge = f.bridge AND h.token_symbol = f.token_symbol
      AND h.day BETWEEN f.day - 7 AND f.day - 1
) earlier
