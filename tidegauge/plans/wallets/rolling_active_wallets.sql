WITH visits AS (
    SELECT DISTINCT bridge, wallet, day, min(day) OVER (PARTITION BY bridge, wallet) AS first_day
    FROM {{bridge_transfer_legs}}
    WHERE wallet IS NOT NULL
), calendar AS (
    SELECT bridge, unnest(generate_series(min(day), (SELECT max(day) FROM visits), INTERVAL 1 DAY))::DATE AS day
    FROM visits
    GROUP BY bridge
)
SELECT c.day, c.bridge,
       count(DISTINCT wallet) FILTER (first_day = c.day) AS new_wallets,
       count(DISTINCT wallet) FILTER (v.day = c.day) AS wallets_1d,
       count(DISTINCT wallet) FILTER (v.day > c.day - 7) AS wallets_7d,
       count(DISTINCT wallet) AS wallets_30d
FROM calendar c
LEFT JOIN visits v ON v.bridge = c.bridge AND v.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day, c.bridge
