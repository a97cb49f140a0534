WITH listed AS (
    SELECT upper(trim(token_symbol)) AS symbol, list(lower(trim(token_address))) AS genuine
    FROM trusted_tokens
    WHERE lower(trim(chain)) = 'ethereum'
    GROUP BY symbol
), legs AS (
    SELECT l.*, coalesce(list_contains(genuine, c.token_address), c.rank = 1) AS is_trusted,
           coalesce(if(is_inflow, amount_usd, 0) - if(is_outflow, amount_usd, 0), 0) AS net
    FROM {{matched_legs}} l
    JOIN {{stablecoin_contract_shares}} c
      ON c.token_symbol = l.token_symbol AND c.token_address = lower(l.token_address)
    LEFT JOIN listed ON listed.symbol = l.token_symbol
    WHERE reason IS NULL
)
SELECT day, bridge, token_symbol,
       count(*) FILTER (NOT is_trusted) AS untrusted_legs,
       sum(net) AS net_usd,
       sum(if(is_trusted, net, 0)) AS trusted_net_usd,
       count(DISTINCT wallet) AS wallets,
       count(DISTINCT wallet) FILTER (is_trusted) AS trusted_wallets
FROM legs
GROUP BY day, bridge, token_symbol
HAVING untrusted_legs > 0
