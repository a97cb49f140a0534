-- Each log whose first topic is that of the publish event, once.
WITH receipts AS (
    SELECT DISTINCT ON (tx_hash) * FROM tx_receipts
), all_logs AS (
    SELECT tx_hash, block_number, block_timestamp, from_address,
           (generate_subscripts(logs, 1) - 1)::INT AS position, unnest(logs) AS log
    FROM receipts
)
SELECT * EXCLUDE log, log.log_index, log.address, log.data
FROM all_logs
WHERE lower(log.topics[1]) = '0x5ca32eef640db57722da8ca4806a320ab01549c9d0f2b84899fcdd1c347b11d1'
