WITH nets AS (
    SELECT day, bridge, chain, coalesce(sum(net_amount_usd), 0) AS net FROM flows_daily GROUP BY ALL
)
SELECT day, bridge, count(*) AS chains,
       count(*) FILTER (net > 0) AS source_chains,
       count(*) FILTER (net < 0) AS destination_chains,
       sum(greatest(net, 0)) AS entered_usd,
       sum(greatest(-net, 0)) AS left_usd,
       entered_usd - left_usd AS imbalance_usd,
       first(chain ORDER BY net DESC, chain) FILTER (net > 0) AS top_source,
       first(chain ORDER BY net, chain) FILTER (net < 0) AS top_destination
FROM nets
GROUP BY day, bridge
