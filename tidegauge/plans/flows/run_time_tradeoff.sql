WITH tried AS (
    SELECT *, unnest(range(49))::INT AS run_hour FROM {{matched_legs}} WHERE reason IS NULL
), judged AS (
    SELECT *, timezone('Asia/Tokyo', loaded_at) >= day + 1 + to_hours(run_hour) AS missed FROM tried
)
SELECT run_hour,
       count(*) FILTER (missed) AS missed_legs,
       coalesce(sum(amount_usd) FILTER (missed), 0) AS missed_volume_usd,
       count(DISTINCT (day, bridge, token_symbol)) FILTER (missed) AS incomplete_flows,
       incomplete_flows / count(DISTINCT (day, bridge, token_symbol)) AS incomplete_share
FROM judged
GROUP BY run_hour
