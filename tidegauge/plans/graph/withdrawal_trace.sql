-- Each step keeps the addresses that one more payment reaches for the first time, or sooner than before.
WITH RECURSIVE paid AS MATERIALIZED (
    FROM {{stablecoin_payments}} WHERE NOT to_bridge
), reached (address, hops, first_reached_at, step) USING KEY (address) AS (
    SELECT receiver, 1, min(block_timestamp), 1 FROM paid WHERE from_bridge GROUP BY receiver
    UNION ALL
    SELECT p.receiver, coalesce(known.hops, r.step + 1), min(p.block_timestamp), r.step + 1
    FROM reached r
    JOIN paid p ON p.sender = r.address AND p.block_timestamp >= r.first_reached_at
    LEFT JOIN recurring.reached known ON known.address = p.receiver
    WHERE known.address IS NULL OR p.block_timestamp < known.first_reached_at
    GROUP BY p.receiver, known.hops, r.step
)
SELECT address, hops, first_reached_at FROM reached
