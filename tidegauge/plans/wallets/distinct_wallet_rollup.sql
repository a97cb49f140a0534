SELECT day, if(grouping(l.bridge) = 1, '_CHAIN', '_BRIDGE') AS level, coalesce(l.bridge, '_TOTAL') AS bridge,
       count(DISTINCT wallet) AS wallets,
       count(DISTINCT wallet) FILTER (is_inflow) AS depositors,
       count(DISTINCT wallet) FILTER (is_outflow) AS withdrawers,
       count(DISTINCT (l.bridge, token_symbol, wallet)) FILTER (wallet IS NOT NULL) AS summed_wallets
FROM {{bridge_transfer_legs}} l
GROUP BY day, ROLLUP (l.bridge)
