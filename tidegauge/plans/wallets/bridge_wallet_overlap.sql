WITH users AS (
    SELECT bridge, wallet, count(*) OVER (PARTITION BY bridge) AS wallets
    FROM {{bridge_transfer_legs}}
    WHERE wallet IS NOT NULL
    GROUP BY bridge, wallet
)
SELECT a.bridge AS bridge_a, b.bridge AS bridge_b, a.wallets AS wallets_a, b.wallets AS wallets_b,
       count(*) AS shared_wallets, count(*) / (a.wallets + b.wallets - count(*)) AS jaccard
FROM users a
JOIN users b ON a.wallet = b.wallet AND a.bridge < b.bridge
GROUP BY 1, 2, 3, 4
