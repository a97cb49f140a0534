WITH volumes AS (
    SELECT bridge, wallet, sum(amount_usd) AS volume
    FROM {{bridge_transfer_legs}}
    WHERE wallet IS NOT NULL AND amount_usd > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(volume) OVER largest_first AS so_far,
           sum(volume) OVER (PARTITION BY bridge) AS whole
    FROM volumes
    WINDOW largest_first AS (PARTITION BY bridge ORDER BY volume DESC, wallet)
)
SELECT bridge, count(*) AS wallets, whole AS volume_usd,
       (sum(volume) FILTER (place <= 10))::DOUBLE / whole::DOUBLE AS top10_share,
       sum((volume::DOUBLE / whole::DOUBLE) ** 2) AS hhi,
       min(place) FILTER (so_far + so_far >= whole) AS wallets_for_half,
       median(volume::DOUBLE) AS median_volume_usd
FROM ranked
GROUP BY bridge, whole
