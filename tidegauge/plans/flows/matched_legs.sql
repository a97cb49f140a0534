-- Every combination of a transfer, a stablecoin row and a book entry, with its amount or why it has none.
-- The amount is worked out in integers: digits down to the tenth decimal place, then rounded half up.
WITH combined AS (
    SELECT t.*, k.token_symbol, k.decimals, b.bridge_address,
           lower(coalesce(b.bridge, 'unknown')) AS bridge,
           CAST(timezone('Asia/Tokyo', t.block_timestamp) AS DATE) AS day,
           lower(t.to_address) IS NOT DISTINCT FROM b.bridge_address AS is_inflow,
           lower(t.from_address) IS NOT DISTINCT FROM b.bridge_address AS is_outflow,
           CASE WHEN regexp_full_match(t.value, '[0-9]+') THEN ltrim(t.value, '0') END AS digits,
           CASE WHEN regexp_full_match(k.decimals, '[0-9]+') THEN TRY_CAST(k.decimals AS UTINYINT) END AS places
    FROM token_transfers t
    JOIN {{stablecoin_rows}} k ON k.address = lower(t.token_address)
    JOIN address_book b ON b.bridge_address IN (lower(t.to_address), lower(t.from_address))
    WHERE b.chain = 'ethereum'
), scaled AS (
    SELECT *,
           '0' || left(digits || repeat('0', 10), greatest(length(digits) + 10 - places, 0)) AS tenths,
           CASE WHEN places IS NOT NULL AND length(tenths) <= 29 THEN (tenths::HUGEINT + 5) // 10 END AS nanos
    FROM combined
), judged AS (
    SELECT *,
           CASE WHEN value IS NOT NULL AND digits IS NULL THEN 'bad_value'
                WHEN decimals IS NOT NULL AND places IS NULL THEN 'bad_decimals'
                WHEN length(tenths) > 29 OR length(nanos::VARCHAR) > 27 THEN 'too_large' END AS reason
    FROM scaled
)
SELECT * EXCLUDE (digits, places, tenths, nanos),
       lower(if(is_inflow, from_address, to_address)) AS wallet,
       CASE WHEN reason IS NULL THEN (nanos::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9) END AS amount_usd
FROM judged
