WITH sent AS (
    SELECT DISTINCT tx_hash FROM tx_receipts WHERE lower(from_address) = '0x9772d832c60bfdc53cd562f23e5b74cb7c949319'
), calls AS (
    SELECT *, if(day = max(day) OVER (), 1, 2) AS queued_in_run FROM {{attestation_run}} WHERE chain = 'ethereum'
)
SELECT day, chain, queued_in_run,
       (SELECT count(*) FROM sent) + row_number() OVER (ORDER BY queued_in_run, day) - 1 AS nonce,
       summary_hash, call_data
FROM calls
