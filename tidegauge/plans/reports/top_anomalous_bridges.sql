WITH flagged AS (
    SELECT day, chain, bridge,
           if(isnan(zscore_30d), NULL, abs(zscore_30d)) AS abs_zscore,
           if(isnan(net_usd), NULL, abs(net_usd)) AS abs_net_usd
    FROM bridge_flows_anoms
    WHERE is_anom_bridge AND day IS NOT NULL AND chain IS NOT NULL
)
SELECT day, chain, (row_number() OVER worst_first)::INT AS rank, bridge, abs_zscore, abs_net_usd
FROM flagged
WINDOW worst_first AS (
    PARTITION BY day, chain ORDER BY abs_zscore DESC NULLS LAST, abs_net_usd DESC NULLS LAST, bridge NULLS LAST
)
QUALIFY rank <= 12
