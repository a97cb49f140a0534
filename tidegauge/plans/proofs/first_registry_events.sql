-- The first event of the registry in each transaction, decodable or not.
FROM {{registry_events}}
WHERE contract = '0x13375db3793a05ebbb2f84cfde77c796a736b29c'
QUALIFY position = min(position) OVER (PARTITION BY tx_hash)
