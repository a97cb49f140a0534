SELECT day, wallet,
       sum(coalesce(amount_usd, 0)) AS volume_usd,
       coalesce(sum(amount_usd) FILTER (is_inflow), 0) AS deposited_usd,
       coalesce(sum(amount_usd) FILTER (is_outflow), 0) AS withdrawn_usd,
       count(*) AS legs,
       count(DISTINCT bridge) AS bridges
FROM {{bridge_transfer_legs}}
WHERE wallet IS NOT NULL
GROUP BY day, wallet
HAVING volume_usd >= 1000000
