WITH per_contract AS (
    SELECT token_symbol, lower(token_address) AS token_address, count(*) AS legs,
           count(DISTINCT wallet) AS wallets, sum(coalesce(amount_usd, 0)) AS volume_usd
    FROM {{matched_legs}}
    WHERE reason IS NULL
    GROUP BY 1, 2
)
SELECT *,
       volume_usd::DOUBLE / nullif(sum(volume_usd) OVER (PARTITION BY token_symbol), 0)::DOUBLE AS volume_share,
       (row_number() OVER (PARTITION BY token_symbol ORDER BY wallets DESC, token_address))::INT AS rank
FROM per_contract
