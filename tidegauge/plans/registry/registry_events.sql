-- Works on the hex digits: byte n starts at digit 2n + 1, and a word has 64 digits.
WITH digits AS (
    SELECT *, CASE WHEN regexp_full_match(data, '0x([0-9a-fA-F]{2}){224,}') THEN lower(data[3:]) END AS h
    FROM {{publish_logs}}
), located AS (
    SELECT *,
           [TRY_CAST('0x' || substr(h, 64 * word + 1, 64) AS UINTEGER)::BIGINT FOR word IN [0, 1, 5, 6]] AS starts,
           [{'at': s + 32, 'size': TRY_CAST('0x' || substr(h, least(2 * s, length(h)) + 1, 64) AS UINTEGER)::BIGINT}
            FOR s IN starts] AS bodies
    FROM digits
), decoded AS (
    SELECT *,
           [CASE WHEN 2 * (b.at + b.size) <= length(h)
                 THEN try(decode(unhex(substr(h, 2 * b.at + 1, 2 * b.size)))) END FOR b IN bodies] AS texts,
           list_count(texts) = 4 AS valid
    FROM located
)
SELECT tx_hash, position, log_index, block_number, block_timestamp,
       lower(address) AS contract, lower(from_address) AS sender, valid,
       if(valid, texts[1], NULL) AS day,
       if(valid, texts[2], NULL) AS chain,
       if(valid, '0x' || substr(h, 129, 64), NULL) AS summary_hash,
       if(valid, substr(h, 193, 64) <> repeat('0', 64), NULL) AS has_anomaly,
       if(valid, TRY_CAST('0x' || substr(h, 257, 64) AS BIGINT), NULL) AS evidence_rows,
       if(valid, texts[3], NULL) AS model,
       if(valid, texts[4], NULL) AS uri
FROM decoded
