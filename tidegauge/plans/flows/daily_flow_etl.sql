WITH computed AS (
    FROM {{flows_under_merged_book}}
    WHERE day = (SELECT CAST(timezone('Asia/Tokyo', max(block_timestamp)) AS DATE) - 1 FROM token_transfers)
)
FROM computed
UNION ALL
FROM flows_daily ANTI JOIN computed USING (day, chain, bridge, token_symbol)
