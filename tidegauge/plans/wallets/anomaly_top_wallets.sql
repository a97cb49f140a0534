WITH nets AS (
    SELECT day, bridge, wallet, count(*) AS legs,
           coalesce(sum(amount_usd) FILTER (is_inflow), 0) - coalesce(sum(amount_usd) FILTER (is_outflow), 0)
               AS net_usd
    FROM {{bridge_transfer_legs}}
    SEMI JOIN (FROM bridge_flows_anoms WHERE chain = 'ethereum' AND is_anom_bridge) USING (day, bridge)
    WHERE wallet IS NOT NULL
    GROUP BY ALL
)
SELECT day, bridge, (row_number() OVER (bridge_day ORDER BY abs(net_usd) DESC, wallet))::INT AS rank,
       wallet, net_usd, legs,
       abs(net_usd)::DOUBLE / nullif(sum(abs(net_usd)) OVER bridge_day, 0)::DOUBLE AS share
FROM nets
WINDOW bridge_day AS (PARTITION BY day, bridge)
QUALIFY rank <= 5
