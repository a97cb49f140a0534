WITH flagged_flows AS (FROM flows_daily SEMI JOIN {{top_anomalous_bridges}} USING (day, chain, bridge))
FROM (WITH flows_daily AS (FROM flagged_flows) FROM {{bridge_evidence}})
