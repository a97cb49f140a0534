WITH totals AS (
    SELECT date_trunc('week', day)::DATE AS week, [chain, bridge, token_symbol][:depth] AS path,
           sum(coalesce(in_amount_usd, 0)) AS in_usd, sum(coalesce(out_amount_usd, 0)) AS out_usd,
           sum(coalesce(net_amount_usd, 0)) AS net_usd, sum(tx_count)::BIGINT AS tx_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM flows_daily)
    GROUP BY 1, 2
)
SELECT c.week, ['total', 'chain', 'bridge', 'token'][len(c.path) + 1] AS level,
       coalesce(c.path[1], '_ALL') AS chain,
       coalesce(c.path[2], '_ALL') AS bridge,
       coalesce(c.path[3], '_ALL') AS token_symbol,
       c.in_usd, c.out_usd, c.net_usd, c.tx_count,
       (c.in_usd + c.out_usd)::DOUBLE / nullif(p.in_usd + p.out_usd, 0)::DOUBLE AS volume_share
FROM totals c
LEFT JOIN totals p ON p.week = c.week AND p.path = array_pop_back(c.path) AND len(p.path) < len(c.path)
