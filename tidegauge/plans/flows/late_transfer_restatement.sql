WITH legs AS (
    SELECT *, timezone('Asia/Tokyo', loaded_at) >= day + 1 + TIME '07:55:00' AS late,
           coalesce(if(is_inflow, amount_usd, 0) - if(is_outflow, amount_usd, 0), 0) AS net
    FROM {{matched_legs}}
    WHERE reason IS NULL
)
SELECT day, bridge, token_symbol,
       count(*) FILTER (late) AS late_legs,
       sum(if(late, 0, net)) AS net_at_run_usd,
       sum(net) AS net_final_usd,
       count(DISTINCT wallet) FILTER (NOT late) AS wallets_at_run,
       count(DISTINCT wallet) AS wallets_final,
       max(loaded_at) AS last_loaded_at
FROM legs
GROUP BY day, bridge, token_symbol
HAVING bool_or(late)
