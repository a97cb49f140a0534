WITH in_cents AS (
    SELECT day, chain, bridge, token_symbol,
           round(in_amount_usd, 2)::DECIMAL(32, 2) AS in_usd,
           round(out_amount_usd, 2)::DECIMAL(32, 2) AS out_usd,
           round(net_amount_usd, 2)::DECIMAL(32, 2) AS net_usd,
           tx_count, unique_wallets
    FROM flows_daily
)
SELECT *, (row_number() OVER largest_first)::INT AS rank
FROM in_cents
WINDOW largest_first AS (PARTITION BY day, chain ORDER BY abs(net_usd) DESC NULLS LAST, bridge, token_symbol)
QUALIFY rank <= 200
