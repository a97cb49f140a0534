WITH computed AS {{flows_under_merged_book}}
SELECT *, 'inserted' AS action FROM computed ANTI JOIN flows_daily USING (day, chain, bridge, token_symbol)
UNION ALL
SELECT *, 'updated' FROM computed SEMI JOIN flows_daily USING (day, chain, bridge, token_symbol)
UNION ALL
SELECT *, 'kept' FROM flows_daily ANTI JOIN computed USING (day, chain, bridge, token_symbol)
